-- Second-difference statistics per meal series.
SELECT subject_id, meal_ts, acceleration_min, acceleration_max, acceleration_mean FROM features
