-- Readings per subject, mode and day; fewer than 231 is sparse.
WITH by_mode AS (
  SELECT r.subject_id, r.ts, r.glucose,
         CASE WHEN r.ts <= s.switch_ts THEN 'Auto Mode' ELSE 'Manual Mode' END AS mode,
         CAST(r.ts AS DATE) AS day
  FROM readings r JOIN switches s ON s.subject_id = r.subject_id
  WHERE r.glucose IS NOT NULL
)
SELECT subject_id, mode, day, count(*) AS n_readings, count(*) < 230.4 AS sparse FROM by_mode GROUP BY ALL
