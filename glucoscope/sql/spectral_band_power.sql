-- Mean power in three frequency bands.
SELECT subject_id, meal_ts, psd1, psd2, psd3 FROM psd
