-- Counts of each day over the exports that had arrived, before and after each one.
WITH rows_in AS (
  SELECT c.subject_id, c.upload_id, u.uploaded_at, glucose, ts, CAST(ts AS DATE) AS day FROM (
    SELECT subject_id, upload_id, CASE WHEN NOT isnan(sensor_glucose) THEN sensor_glucose END AS glucose,
           CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts
    FROM cgm_rows) c JOIN uploads u USING (upload_id)
  WHERE glucose IS NOT NULL AND ts IS NOT NULL
), touched AS (SELECT DISTINCT upload_id, uploaded_at, subject_id, day FROM rows_in
), merged AS (
  SELECT t.upload_id, t.subject_id, t.day, r.ts, max(glucose) AS after,
         max(glucose) FILTER (WHERE (r.uploaded_at, r.upload_id) < (t.uploaded_at, t.upload_id)) AS before
  FROM touched t JOIN rows_in r ON r.subject_id = t.subject_id AND r.day = t.day AND (r.uploaded_at, r.upload_id) <= (t.uploaded_at, t.upload_id)
  GROUP BY ALL
)
SELECT upload_id, subject_id, day, count(before) AS readings_before, count(after) AS readings_after,
       count(*) FILTER (WHERE before < 70) AS hypo_before, count(*) FILTER (WHERE after < 70) AS hypo_after,
       count(*) FILTER (WHERE before > 180) AS hyper_before, count(*) FILTER (WHERE after > 180) AS hyper_after
FROM merged GROUP BY ALL
HAVING readings_before <> readings_after OR hypo_before <> hypo_after OR hyper_before <> hyper_after
