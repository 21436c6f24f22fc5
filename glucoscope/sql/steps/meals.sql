-- Intakes without another one in the next two hours.
SELECT subject_id, ts AS meal_ts, carbs FROM ordered
WHERE next_ts IS NULL OR next_ts >= ts + INTERVAL 2 HOUR
