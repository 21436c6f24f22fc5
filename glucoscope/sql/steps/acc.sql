-- Statistics of the second differences.
SELECT subject_id, meal_ts, min(a) AS acceleration_min, max(a) AS acceleration_max, avg(a) AS acceleration_mean
FROM d2 WHERE a IS NOT NULL GROUP BY ALL
