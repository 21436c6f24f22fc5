-- Step-change statistics per meal series.
SELECT subject_id, meal_ts, velocity_min, velocity_max, velocity_mean FROM features
