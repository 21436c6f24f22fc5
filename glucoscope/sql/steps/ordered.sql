-- Intakes with the time of the next one.
SELECT *, lead(ts) OVER (PARTITION BY subject_id ORDER BY ts, carbs) AS next_ts FROM intakes
