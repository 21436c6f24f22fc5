-- Sensor rows failing validation with the first failed rule.
SELECT c.upload_id, c.row_index, c.subject_id,
       CASE WHEN NOT regexp_full_match(c.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 OR try_strptime(c.date_text, '%m/%d/%Y') IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(c.time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 OR try_strptime(c.time_text, '%H:%M:%S') IS NULL THEN 'bad_time'
            WHEN u.upload_id IS NULL THEN 'unknown_upload'
            WHEN u.subject_id IS DISTINCT FROM c.subject_id THEN 'subject_mismatch'
            WHEN c.sensor_glucose IS NOT NULL AND NOT isnan(c.sensor_glucose)
                 AND (c.sensor_glucose < 40 OR c.sensor_glucose > 400) THEN 'out_of_range'
       END AS reason
FROM cgm_rows c LEFT JOIN uploads u ON u.upload_id = c.upload_id
WHERE reason IS NOT NULL
