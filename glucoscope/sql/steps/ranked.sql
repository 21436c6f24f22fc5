-- Bins by falling magnitude.
SELECT subject_id, meal_ts, bin, mag,
       row_number() OVER (PARTITION BY subject_id, meal_ts ORDER BY round(mag, 6) DESC, bin DESC) AS rb,
       row_number() OVER (PARTITION BY subject_id, meal_ts ORDER BY mag DESC) AS rm
FROM spec
