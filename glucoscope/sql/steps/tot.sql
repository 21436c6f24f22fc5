-- Total of each series.
SELECT subject_id, meal_ts, sum(x) AS s FROM pts GROUP BY ALL
