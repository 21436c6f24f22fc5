-- One-sided power spectrum.
SELECT subject_id, meal_ts, k,
       CASE WHEN k = 0 THEN 0.0 WHEN k = 15 THEN mag * mag / 30 ELSE 2 * mag * mag / 30 END AS p
FROM half
