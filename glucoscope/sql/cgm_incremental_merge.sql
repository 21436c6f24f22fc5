-- Readings after merging every listed upload: as ingest, restricted to rows of listed uploads.
WITH parsed AS (
  SELECT subject_id,
         CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts,
         CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END AS glucose,
         CASE WHEN isnan(isig_value) THEN NULL ELSE isig_value END AS isig,
         sensor_event AS event
  FROM cgm_rows WHERE upload_id IN (SELECT upload_id FROM uploads)
)
SELECT subject_id, ts, max(glucose) AS glucose, max(isig) AS isig, min(event) AS event
FROM parsed WHERE ts IS NOT NULL
GROUP BY subject_id, ts
