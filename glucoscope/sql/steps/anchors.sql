-- Meals with their first later reading and 20-gram label.
SELECT m.subject_id, m.meal_ts, p.ts AS anchor_ts, m.carbs,
       CAST(floor((m.carbs - min(m.carbs) OVER (PARTITION BY m.subject_id)) / 20) AS BIGINT) AS label
FROM meals m ASOF LEFT JOIN present p ON p.subject_id = m.subject_id AND p.ts >= m.meal_ts
