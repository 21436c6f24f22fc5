-- Thinned readings per eligible meal and whether there are exactly 30.
SELECT subject_id, meal_ts, n_readings, complete FROM completeness
