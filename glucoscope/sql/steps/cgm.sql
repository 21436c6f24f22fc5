-- Sensor rows with a parsed time, NaN read as NULL.
SELECT subject_id,
       CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts,
       CASE WHEN isnan(sensor_glucose) THEN NULL ELSE sensor_glucose END AS glucose
FROM cgm_rows
