-- Per clinic site and mode: report subjects and mean whole-day in-range and hyper percentages.
WITH report AS (
WITH parsed AS (
  SELECT subject_id,
         CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts,
         CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END AS glucose
  FROM cgm_rows
),
readings AS (
  SELECT subject_id, ts, max(glucose) AS glucose FROM parsed WHERE ts IS NOT NULL GROUP BY subject_id, ts
),
switches AS (
  SELECT subject_id, min(try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S')) AS switch_ts
  FROM pump_rows
  WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF'
    AND regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
  GROUP BY subject_id
  HAVING switch_ts IS NOT NULL
),
by_mode AS (
  SELECT r.subject_id, r.ts, r.glucose,
         CASE WHEN r.ts <= s.switch_ts THEN 'Auto Mode' ELSE 'Manual Mode' END AS mode,
         CAST(r.ts AS DATE) AS day
  FROM readings r JOIN switches s ON s.subject_id = r.subject_id
  WHERE r.glucose IS NOT NULL
),
coverage AS (
  SELECT subject_id, mode, day, count(*) AS n_readings FROM by_mode GROUP BY ALL
),
kept AS (
  SELECT b.* FROM by_mode b JOIN coverage c USING (subject_id, mode, day) WHERE c.n_readings >= 231
),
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
),
modes AS (
  SELECT subject_id, m.mode FROM switches, (VALUES ('Manual Mode'), ('Auto Mode')) m(mode)
),
means AS (SELECT subject_id, mode, segment || '_' || band AS cell, avg(pct) AS v FROM daily GROUP BY ALL)
SELECT m.subject_id, m.mode,
  max(v) FILTER (WHERE cell = 'overnight_hyper') AS overnight_hyper,
  max(v) FILTER (WHERE cell = 'overnight_hyper_critical') AS overnight_hyper_critical,
  max(v) FILTER (WHERE cell = 'overnight_in_range') AS overnight_in_range,
  max(v) FILTER (WHERE cell = 'overnight_in_range_secondary') AS overnight_in_range_secondary,
  max(v) FILTER (WHERE cell = 'overnight_hypo_1') AS overnight_hypo_1,
  CASE WHEN m.mode = 'Auto Mode' THEN coalesce(max(v) FILTER (WHERE cell = 'overnight_hypo_2'), 0.0) ELSE max(v) FILTER (WHERE cell = 'overnight_hypo_2') END AS overnight_hypo_2,
  max(v) FILTER (WHERE cell = 'daytime_hyper') AS daytime_hyper,
  max(v) FILTER (WHERE cell = 'daytime_hyper_critical') AS daytime_hyper_critical,
  max(v) FILTER (WHERE cell = 'daytime_in_range') AS daytime_in_range,
  max(v) FILTER (WHERE cell = 'daytime_in_range_secondary') AS daytime_in_range_secondary,
  max(v) FILTER (WHERE cell = 'daytime_hypo_1') AS daytime_hypo_1,
  max(v) FILTER (WHERE cell = 'daytime_hypo_2') AS daytime_hypo_2,
  max(v) FILTER (WHERE cell = 'whole_day_hyper') AS whole_day_hyper,
  max(v) FILTER (WHERE cell = 'whole_day_hyper_critical') AS whole_day_hyper_critical,
  max(v) FILTER (WHERE cell = 'whole_day_in_range') AS whole_day_in_range,
  max(v) FILTER (WHERE cell = 'whole_day_in_range_secondary') AS whole_day_in_range_secondary,
  max(v) FILTER (WHERE cell = 'whole_day_hypo_1') AS whole_day_hypo_1,
  max(v) FILTER (WHERE cell = 'whole_day_hypo_2') AS whole_day_hypo_2
FROM modes m LEFT JOIN means x ON x.subject_id = m.subject_id AND x.mode = m.mode
GROUP BY m.subject_id, m.mode
)
SELECT s.site_code, r.mode, count(*)::BIGINT AS n_subjects, avg(r.whole_day_in_range) AS mean_in_range,
       avg(r.whole_day_hyper) AS mean_hyper
FROM report r LEFT JOIN subjects s ON s.subject_id = r.subject_id
GROUP BY s.site_code, r.mode
