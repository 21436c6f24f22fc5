-- Magnitudes as one list.
SELECT subject_id, meal_ts, list(mag ORDER BY bin) AS magnitudes FROM spec GROUP BY ALL
