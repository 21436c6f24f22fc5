-- One row per upload with device kinds, normalised serial, row counts and time span.
WITH rows_ts AS (
  SELECT upload_id, 'cgm' AS src, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts FROM cgm_rows
  UNION ALL
  SELECT upload_id, 'pump', CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END FROM pump_rows
)
SELECT u.upload_id, u.subject_id, upper(trim(u.pump_serial, E' \t\n\r\f\v')) AS pump_serial,
       pm.device_kind AS pump_kind, sm.device_kind AS sensor_kind, u.uploaded_at,
       (SELECT count(*) FROM rows_ts r WHERE r.upload_id = u.upload_id AND r.src = 'cgm')::BIGINT AS cgm_rows_n,
       (SELECT count(*) FROM rows_ts r WHERE r.upload_id = u.upload_id AND r.src = 'pump')::BIGINT AS pump_rows_n,
       (SELECT min(ts) FROM rows_ts r WHERE r.upload_id = u.upload_id) AS first_ts,
       (SELECT max(ts) FROM rows_ts r WHERE r.upload_id = u.upload_id) AS last_ts
FROM uploads u
LEFT JOIN device_models pm ON pm.model_code = u.pump_model
LEFT JOIN device_models sm ON sm.model_code = u.sensor_model
