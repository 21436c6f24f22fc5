-- Earliest exact automatic-mode marker per subject.
SELECT subject_id, min(try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S')) AS switch_ts
FROM pump_rows
WHERE alarm = 'AUTO MODE ACTIVE PLGM OFF'
  AND regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') IS NOT NULL
GROUP BY subject_id
