-- Pump rows failing validation with the first failed rule.
SELECT p.upload_id, p.row_index, p.subject_id,
       CASE WHEN NOT regexp_full_match(p.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 OR try_strptime(p.date_text, '%m/%d/%Y') IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(p.time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                 OR try_strptime(p.time_text, '%H:%M:%S') IS NULL THEN 'bad_time'
            WHEN u.upload_id IS NULL THEN 'unknown_upload'
            WHEN u.subject_id IS DISTINCT FROM p.subject_id THEN 'subject_mismatch'
            WHEN p.carb_input_g < 0 THEN 'negative_carbs'
       END AS reason
FROM pump_rows p LEFT JOIN uploads u ON u.upload_id = p.upload_id
WHERE reason IS NOT NULL
