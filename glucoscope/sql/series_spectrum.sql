-- DFT magnitudes of each meal series.
SELECT subject_id, meal_ts, magnitudes FROM spectrum
