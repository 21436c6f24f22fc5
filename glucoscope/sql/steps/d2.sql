-- Differences between neighbouring steps.
SELECT subject_id, meal_ts, d - lag(d) OVER (PARTITION BY subject_id, meal_ts ORDER BY j) AS a FROM d1
