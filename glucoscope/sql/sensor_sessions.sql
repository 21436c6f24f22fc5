-- Readings from each sensor change up to the subject's next one.
WITH parsed AS (
  SELECT c.subject_id, try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') AS ts,
         CASE WHEN NOT isnan(sensor_glucose) THEN sensor_glucose END AS glucose, sensor_event, sensor_model
  FROM cgm_rows c LEFT JOIN uploads u USING (upload_id)
  WHERE regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
),
readings AS (SELECT subject_id, ts, max(glucose) AS glucose FROM parsed WHERE ts IS NOT NULL GROUP BY ALL),
starts AS (
  SELECT subject_id, ts AS start_ts, min(sensor_model) AS sensor_model
  FROM parsed WHERE ts IS NOT NULL AND sensor_event = 'SENSOR CHANGED' GROUP BY ALL
),
worn AS (SELECT r.*, start_ts, sensor_model FROM readings r ASOF JOIN starts s ON r.subject_id = s.subject_id AND r.ts >= s.start_ts),
gaps AS (
  SELECT subject_id, start_ts, max(gap) AS longest_gap_s
  FROM (SELECT subject_id, start_ts, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY subject_id, start_ts ORDER BY ts)) AS gap
        FROM worn WHERE glucose IS NOT NULL)
  GROUP BY ALL
),
counted AS (
  SELECT subject_id, start_ts, sensor_model, count(*) AS n_readings, count(*) - count(glucose) AS n_missing,
         max(ts) FILTER (glucose IS NOT NULL) AS last_value_ts
  FROM worn GROUP BY ALL
)
SELECT subject_id, start_ts, sensor_model, n_readings, n_missing, last_value_ts,
       (epoch(last_value_ts) - epoch(start_ts))::BIGINT AS life_s, longest_gap_s::BIGINT AS longest_gap_s
FROM counted LEFT JOIN gaps USING (subject_id, start_ts)
