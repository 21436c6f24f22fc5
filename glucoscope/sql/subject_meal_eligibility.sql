-- Isolated meals per subject; eligible with at least 30.
SELECT subject_id, count(*)::BIGINT AS n_meals, count(*) >= 30 AS eligible FROM meals GROUP BY subject_id
