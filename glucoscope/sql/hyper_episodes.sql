-- Runs of consecutive readings above 250 mg/dL (no step over 20 minutes) lasting at least 15 minutes.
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
  HAVING max(glucose) IS NOT NULL
),
ordered AS (
  SELECT subject_id, ts, glucose, glucose > 250 AS low,
         lag(ts) OVER (PARTITION BY subject_id ORDER BY ts) AS prev_ts,
         lag(glucose > 250) OVER (PARTITION BY subject_id ORDER BY ts) AS prev_low
  FROM readings
),
flagged AS (
  SELECT *, CASE WHEN low AND NOT (coalesce(prev_low, false) AND date_diff('second', prev_ts, ts) <= 1200)
                 THEN 1 ELSE 0 END AS starts
  FROM ordered
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY subject_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
)
SELECT subject_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS n_readings,
       max(glucose) AS max_glucose, date_diff('second', min(ts), max(ts))::BIGINT AS duration_s
FROM numbered
WHERE low
GROUP BY subject_id, run
HAVING date_diff('second', min(ts), max(ts)) >= 900
