-- Steps between neighbouring values.
SELECT subject_id, meal_ts, j, x - lag(x) OVER (PARTITION BY subject_id, meal_ts ORDER BY j) AS d FROM pts
