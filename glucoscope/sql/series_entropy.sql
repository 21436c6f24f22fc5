-- Entropy in bits of each normalised meal series.
SELECT subject_id, meal_ts, entropy FROM features
