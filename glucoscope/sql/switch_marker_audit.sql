-- Alarm texts equal to the marker only after trimming, collapsing spaces and upper-casing.
SELECT subject_id, alarm, count(*) AS n,
       min(CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END) AS first_ts
FROM pump_rows
WHERE alarm <> 'AUTO MODE ACTIVE PLGM OFF'
  AND upper(regexp_replace(trim(alarm, E' \t\n\r\f\v'), '\s+', ' ', 'g')) = 'AUTO MODE ACTIVE PLGM OFF'
GROUP BY subject_id, alarm
