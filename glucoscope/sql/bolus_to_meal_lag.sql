-- Per isolated meal, the nearest bolus within an hour either side: smallest |lag|, then earlier, then larger dose.
WITH boluses AS (
  SELECT subject_id, ts AS bolus_ts, bolus_delivered_u AS bolus_u FROM pump
  WHERE ts IS NOT NULL AND bolus_delivered_u IS NOT NULL AND bolus_delivered_u > 0
),
ranked AS (
  SELECT m.subject_id, m.meal_ts, b.bolus_ts, b.bolus_u,
         row_number() OVER (PARTITION BY m.subject_id, m.meal_ts
                            ORDER BY abs(date_diff('second', m.meal_ts, b.bolus_ts)), b.bolus_ts, b.bolus_u DESC) AS rn
  FROM meals m JOIN boluses b
    ON b.subject_id = m.subject_id
   AND abs(date_diff('second', m.meal_ts, b.bolus_ts)) <= 3600
)
SELECT m.subject_id, m.meal_ts, m.carbs, r.bolus_ts,
       date_diff('second', m.meal_ts, r.bolus_ts)::BIGINT AS lag_s, r.bolus_u
FROM meals m LEFT JOIN ranked r ON r.subject_id = m.subject_id AND r.meal_ts = m.meal_ts AND r.rn = 1
