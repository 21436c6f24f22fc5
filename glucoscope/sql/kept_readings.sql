-- Readings of days with at least 231 readings within their mode.
WITH by_mode AS (
  SELECT r.subject_id, r.ts, r.glucose,
         CASE WHEN r.ts <= s.switch_ts THEN 'Auto Mode' ELSE 'Manual Mode' END AS mode,
         CAST(r.ts AS DATE) AS day
  FROM readings r JOIN switches s ON s.subject_id = r.subject_id
  WHERE r.glucose IS NOT NULL
),
coverage AS (  SELECT subject_id, mode, day, count(*) AS n_readings FROM by_mode GROUP BY ALL),
kept AS (  SELECT b.* FROM by_mode b JOIN coverage c USING (subject_id, mode, day) WHERE c.n_readings >= 231)
SELECT subject_id, ts, glucose, mode, day FROM kept
