-- Per subject and night with a reading before 06:00: low episodes (as hypo_episodes) starting before 06:00.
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
  SELECT subject_id, ts, glucose, glucose < 70 AS low,
         lag(ts) OVER (PARTITION BY subject_id ORDER BY ts) AS prev_ts,
         lag(glucose < 70) OVER (PARTITION BY subject_id ORDER BY ts) AS prev_low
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
),
episodes AS (
  SELECT subject_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS n_readings,
         min(glucose) AS min_glucose, date_diff('second', min(ts), max(ts))::BIGINT AS duration_s
  FROM numbered
  WHERE low
  GROUP BY subject_id, run
  HAVING date_diff('second', min(ts), max(ts)) >= 900
),
nights AS (
  SELECT subject_id, CAST(ts AS DATE) AS night, count(*)::BIGINT AS n_readings
  FROM readings WHERE hour(ts) < 6 GROUP BY subject_id, CAST(ts AS DATE)
),
lows AS (
  SELECT n.subject_id, n.night, count(*) AS n
  FROM nights n JOIN episodes e
    ON e.subject_id = n.subject_id AND e.start_ts < n.night + INTERVAL 6 HOUR AND e.end_ts >= n.night
  GROUP BY n.subject_id, n.night
)
SELECT n.subject_id, n.night, n.n_readings, coalesce(l.n, 0)::BIGINT AS n_low_episodes, coalesce(l.n, 0) > 0 AS has_low
FROM nights n LEFT JOIN lows l ON l.subject_id = n.subject_id AND l.night = n.night
