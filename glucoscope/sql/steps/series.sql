-- The thirty readings of each complete window in time order.
SELECT t.subject_id, t.meal_ts, e.label, list(t.glucose ORDER BY t.ts) AS series
FROM thin t JOIN eligible e ON e.subject_id = t.subject_id AND e.meal_ts = t.meal_ts
GROUP BY t.subject_id, t.meal_ts, e.label HAVING count(*) = 30
