-- Pump entries after merging every listed upload, each entry once.
WITH parsed AS (
  SELECT subject_id,
         CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') END AS ts,
         alarm,
         CASE WHEN isnan(carb_input_g) THEN NULL ELSE carb_input_g END AS carb_input_g,
         CASE WHEN isnan(bolus_delivered_u) THEN NULL ELSE bolus_delivered_u END AS bolus_delivered_u,
         CASE WHEN isnan(basal_rate_u_h) THEN NULL ELSE basal_rate_u_h END AS basal_rate_u_h,
         CASE WHEN isnan(bg_reading) THEN NULL ELSE bg_reading END AS bg_reading,
         event_marker
  FROM pump_rows WHERE upload_id IN (SELECT upload_id FROM uploads)
)
SELECT DISTINCT subject_id, ts, alarm, carb_input_g, bolus_delivered_u, basal_rate_u_h, bg_reading, event_marker
FROM parsed WHERE ts IS NOT NULL
