-- One row per value of a series.
SELECT subject_id, meal_ts, label, unnest(series) AS x, unnest(range(30)) AS j FROM series
