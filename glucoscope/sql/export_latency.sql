-- Seconds from each upload's newest sensor reading to its arrival.
WITH last AS (SELECT upload_id, max(CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END) AS last_reading_ts FROM cgm_rows GROUP BY upload_id)
SELECT u.upload_id, u.subject_id, u.uploaded_at, l.last_reading_ts,
       date_diff('second', l.last_reading_ts, u.uploaded_at)::BIGINT AS latency_s
FROM uploads u JOIN last l USING (upload_id)
