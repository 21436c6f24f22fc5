-- Mean, population deviation, coefficient of variation and GMI of glucose per subject and mode.
WITH by_mode AS (
  SELECT r.subject_id, r.ts, r.glucose,
         CASE WHEN r.ts <= s.switch_ts THEN 'Auto Mode' ELSE 'Manual Mode' END AS mode,
         CAST(r.ts AS DATE) AS day
  FROM readings r JOIN switches s ON s.subject_id = r.subject_id
  WHERE r.glucose IS NOT NULL
)
SELECT subject_id, mode, count(*)::BIGINT AS n_readings, avg(glucose) AS mean_glucose,
       stddev_pop(glucose) AS sd_glucose,
       CASE WHEN avg(glucose) = 0 THEN NULL ELSE stddev_pop(glucose) * 100.0 / avg(glucose) END AS cv_pct,
       3.31 + 0.02392 * avg(glucose) AS gmi_pct
FROM by_mode
GROUP BY subject_id, mode
