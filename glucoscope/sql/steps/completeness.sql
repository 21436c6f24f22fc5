-- Thinned readings of each window.
SELECT e.subject_id, e.meal_ts, count(t.ts)::BIGINT AS n_readings, count(t.ts) = 30 AS complete
FROM eligible e LEFT JOIN thin t ON t.subject_id = e.subject_id AND t.meal_ts = e.meal_ts
GROUP BY e.subject_id, e.meal_ts
