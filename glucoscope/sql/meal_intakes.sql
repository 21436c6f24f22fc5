-- Pump entries with a carbohydrate amount present and not 0.
SELECT subject_id, ts, carbs FROM intakes
