-- Window readings followed by a gap of five minutes or more.
SELECT subject_id, meal_ts, ts, glucose FROM (
  SELECT *, lead(ts) OVER (PARTITION BY subject_id, meal_ts ORDER BY ts) AS nx FROM win
) WHERE nx IS NULL OR nx >= ts + INTERVAL 300 SECOND
