-- Distinct sensor instants shared by each pair of uploads of one subject.
WITH r AS (  SELECT DISTINCT subject_id, upload_id, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts FROM cgm_rows)
SELECT a.subject_id, a.upload_id AS upload_a, b.upload_id AS upload_b, count(*)::BIGINT AS shared_n
FROM r a JOIN r b ON a.subject_id = b.subject_id AND a.ts = b.ts AND a.upload_id < b.upload_id
WHERE a.ts IS NOT NULL
GROUP BY a.subject_id, a.upload_id, b.upload_id
