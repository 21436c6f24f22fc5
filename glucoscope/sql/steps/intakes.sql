-- Entries that record carbohydrates.
SELECT subject_id, ts, carb_input_g AS carbs FROM pump
WHERE ts IS NOT NULL AND carb_input_g IS NOT NULL AND carb_input_g <> 0
