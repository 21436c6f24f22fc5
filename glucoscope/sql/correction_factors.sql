-- Boluses without food and without any other dose or intake four hours either side, and the fall of glucose after them.
WITH doses AS (
  SELECT *, row_number() OVER () AS id FROM pump WHERE ts IS NOT NULL AND (bolus_delivered_u > 0 OR (carb_input_g IS NOT NULL AND carb_input_g <> 0))
), alone AS (
  SELECT id, subject_id, ts, bolus_delivered_u AS units FROM doses d
  WHERE bolus_delivered_u > 0 AND carb_input_g = 0 AND NOT EXISTS (
    SELECT 1 FROM doses o WHERE o.subject_id = d.subject_id AND o.id <> d.id AND abs(date_diff('second', o.ts, d.ts)) <= 14400)
), near AS (
  SELECT id, a.subject_id, units, late, glucose,
         row_number() OVER (PARTITION BY id, late ORDER BY abs(date_diff('second', r.ts, a.ts + late * INTERVAL 4 HOUR)), r.ts) AS place
  FROM alone a, (SELECT unnest([0, 1]) AS late) JOIN readings r
    ON r.subject_id = a.subject_id AND glucose IS NOT NULL AND abs(date_diff('second', r.ts, a.ts + late * INTERVAL 4 HOUR)) <= 300
), drops AS (
  SELECT id, subject_id, (max(glucose) FILTER (WHERE late = 0) - max(glucose) FILTER (WHERE late = 1)) / units AS drop_u
  FROM near WHERE place = 1 GROUP BY id, subject_id, units
)
SELECT subject_id, count(*) AS n_corrections, median(drop_u) AS drop_per_unit FROM drops WHERE drop_u IS NOT NULL GROUP BY subject_id
