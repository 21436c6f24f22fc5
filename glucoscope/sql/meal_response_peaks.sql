-- Per complete window: peak glucose, seconds from anchor to its first occurrence, rise from the first reading.
WITH complete AS (  SELECT subject_id, meal_ts FROM thin GROUP BY subject_id, meal_ts HAVING count(*) = 30),
pts AS (
  SELECT t.*, max(t.glucose) OVER (PARTITION BY t.subject_id, t.meal_ts) AS peak
  FROM thin t JOIN complete c ON c.subject_id = t.subject_id AND c.meal_ts = t.meal_ts
)
SELECT p.subject_id, p.meal_ts, e.label, e.anchor_ts, max(p.glucose) AS peak_glucose,
       date_diff('second', e.anchor_ts, min(p.ts) FILTER (WHERE p.glucose = p.peak))::BIGINT AS peak_delay_s,
       max(p.glucose) - arg_min(p.glucose, p.ts) AS rise
FROM pts p JOIN eligible e ON e.subject_id = p.subject_id AND e.meal_ts = p.meal_ts
GROUP BY p.subject_id, p.meal_ts, e.label, e.anchor_ts
