-- Carbohydrate range of each subject's isolated meals.
SELECT subject_id, min(carbs) AS min_carbs, max(carbs) AS max_carbs, count(*)::BIGINT AS n_meals FROM meals GROUP BY subject_id
