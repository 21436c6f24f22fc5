-- Readings numbered oldest to newest per subject, with seconds since the previous reading.
WITH r AS (SELECT DISTINCT subject_id, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts FROM cgm_rows)
SELECT subject_id, ts,
       row_number() OVER (PARTITION BY subject_id ORDER BY ts)::BIGINT AS seq,
       date_diff('second', lag(ts) OVER (PARTITION BY subject_id ORDER BY ts), ts)::BIGINT AS gap_s
FROM r WHERE ts IS NOT NULL
