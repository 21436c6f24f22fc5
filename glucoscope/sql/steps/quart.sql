-- Interquartile range of each series.
SELECT subject_id, meal_ts, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS qiqr FROM pts GROUP BY ALL
