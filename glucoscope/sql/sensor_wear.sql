-- Per subject and calendar month: readings with a value, distinct five-minute slots filled, share of the month's slots.
WITH parsed AS (
  SELECT subject_id,
         CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts,
         CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END AS glucose
  FROM cgm_rows
),
readings AS (  SELECT subject_id, ts FROM parsed WHERE ts IS NOT NULL GROUP BY subject_id, ts HAVING max(glucose) IS NOT NULL)
SELECT subject_id,
       CAST(date_trunc('month', ts) AS DATE) AS month,
       count(*)::BIGINT AS n_readings,
       count(DISTINCT floor(epoch(ts) / 300))::BIGINT AS n_slots,
       (day(last_day(min(ts))) * 288)::BIGINT AS expected_slots,
       count(DISTINCT floor(epoch(ts) / 300)) * 100.0 / (day(last_day(min(ts))) * 288) AS wear_pct
FROM readings
GROUP BY subject_id, CAST(date_trunc('month', ts) AS DATE)
