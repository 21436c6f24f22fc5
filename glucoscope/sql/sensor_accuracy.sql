-- Meter values against the nearest reading within 300 seconds, per sensor model.
WITH sensor AS (
  SELECT c.subject_id, try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') AS ts,
         max(CASE WHEN NOT isnan(sensor_glucose) THEN sensor_glucose END) AS glucose, min(sensor_model) AS sensor_model
  FROM cgm_rows c LEFT JOIN uploads u USING (upload_id)
  WHERE regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
  GROUP BY ALL
),
meter AS (
  SELECT DISTINCT subject_id, try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') AS ts, bg_reading AS bg
  FROM pump_rows
  WHERE bg_reading > 0 AND NOT isnan(bg_reading)
    AND regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
),
pairs AS (
  SELECT bg, glucose, sensor_model,
         row_number() OVER (PARTITION BY m.subject_id, m.ts, bg ORDER BY abs(epoch(s.ts) - epoch(m.ts)), s.ts) AS place
  FROM meter m JOIN sensor s ON s.subject_id = m.subject_id AND s.ts BETWEEN m.ts - INTERVAL 300 SECOND AND m.ts + INTERVAL 300 SECOND
  WHERE glucose IS NOT NULL
)
SELECT sensor_model, count(*) AS n_pairs, avg(100 * abs(glucose - bg) / bg) AS mard_pct, avg(glucose - bg) AS bias
FROM pairs WHERE place = 1 GROUP BY sensor_model
