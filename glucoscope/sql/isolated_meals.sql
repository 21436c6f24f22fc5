-- Intakes whose next intake (by time, then amount) is at least two hours later.
SELECT subject_id, meal_ts, carbs FROM meals
