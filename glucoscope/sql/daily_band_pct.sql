-- Per kept day, segment and band with a hit: hits and hits x 100 / 288.
WITH by_mode AS (
  SELECT r.subject_id, r.ts, r.glucose,
         CASE WHEN r.ts <= s.switch_ts THEN 'Auto Mode' ELSE 'Manual Mode' END AS mode,
         CAST(r.ts AS DATE) AS day
  FROM readings r JOIN switches s ON s.subject_id = r.subject_id
  WHERE r.glucose IS NOT NULL
),
coverage AS (  SELECT subject_id, mode, day, count(*) AS n_readings FROM by_mode GROUP BY ALL),
kept AS (  SELECT b.* FROM by_mode b JOIN coverage c USING (subject_id, mode, day) WHERE c.n_readings >= 231),
segmented AS (
  SELECT subject_id, mode, day, glucose, 'whole_day' AS segment FROM kept
  UNION ALL
  SELECT subject_id, mode, day, glucose, CASE WHEN hour(ts) < 6 THEN 'overnight' ELSE 'daytime' END FROM kept
),
hits AS (
  SELECT subject_id, mode, day, segment, 'hyper' AS band FROM segmented WHERE glucose > 180
  UNION ALL SELECT subject_id, mode, day, segment, 'hyper_critical' FROM segmented WHERE glucose > 250
  UNION ALL SELECT subject_id, mode, day, segment, 'in_range' FROM segmented WHERE glucose <= 180
  UNION ALL SELECT subject_id, mode, day, segment, 'in_range_secondary' FROM segmented WHERE glucose <= 150
  UNION ALL SELECT subject_id, mode, day, segment, 'hypo_1' FROM segmented WHERE glucose < 70
  UNION ALL SELECT subject_id, mode, day, segment, 'hypo_2' FROM segmented WHERE glucose < 54
),
daily AS (
  SELECT subject_id, mode, day, segment, band, count(*)::BIGINT AS hits, count(*) * 100.0 / 288 AS pct
  FROM hits GROUP BY ALL
)
SELECT subject_id, mode, day, segment, band, hits, pct FROM daily
