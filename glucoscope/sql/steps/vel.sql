-- Statistics of the steps.
SELECT subject_id, meal_ts, min(d) AS velocity_min, max(d) AS velocity_max, avg(d) AS velocity_mean
FROM d1 WHERE d IS NOT NULL GROUP BY ALL
