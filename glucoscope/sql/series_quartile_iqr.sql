-- Interquartile range of each meal series.
SELECT subject_id, meal_ts, qiqr AS iqr FROM features
