-- Daily bolus, basal and carbohydrate sums; each basal rate runs until the subject's next one.
WITH entries AS (
  SELECT DISTINCT subject_id, try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M:%S') AS ts, alarm, event_marker,
         CASE WHEN NOT isnan(carb_input_g) THEN carb_input_g END AS carbs, CASE WHEN NOT isnan(bolus_delivered_u) THEN bolus_delivered_u END AS bolus,
         CASE WHEN NOT isnan(basal_rate_u_h) THEN basal_rate_u_h END AS rate, CASE WHEN NOT isnan(bg_reading) THEN bg_reading END AS bg
  FROM pump_rows
  WHERE regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND regexp_full_match(time_text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
),
timed AS (SELECT * FROM entries WHERE ts IS NOT NULL),
extent AS (SELECT subject_id, min(ts) AS first_ts, max(ts) AS last_ts FROM timed GROUP BY subject_id),
days AS (SELECT subject_id, unnest(generate_series(first_ts::DATE, last_ts::DATE, INTERVAL 1 DAY))::DATE AS day FROM extent),
rates AS (SELECT subject_id, ts, max(rate) AS rate FROM timed WHERE rate IS NOT NULL GROUP BY subject_id, ts),
spans AS (
  SELECT subject_id, ts, rate, coalesce(lead(ts) OVER (PARTITION BY subject_id ORDER BY ts), last_ts) AS until
  FROM rates JOIN extent USING (subject_id)
),
basal AS (
  SELECT d.subject_id, d.day, sum(rate * s) / 3600 AS units, sum(s) / 3600 AS hours
  FROM days d JOIN (SELECT * FROM spans) p ON p.subject_id = d.subject_id AND p.ts < d.day + INTERVAL 1 DAY AND p.until > d.day,
       LATERAL (SELECT epoch(least(p.until, d.day + INTERVAL 1 DAY)) - epoch(greatest(p.ts, d.day::TIMESTAMP)) AS s)
  GROUP BY ALL
),
sums AS (SELECT subject_id, ts::DATE AS day, sum(bolus) AS bolus, sum(carbs) AS carbs FROM timed GROUP BY ALL)
SELECT subject_id, day, coalesce(bolus, 0) AS bolus_u, coalesce(units, 0) AS basal_u, coalesce(bolus, 0) + coalesce(units, 0) AS total_u,
       coalesce(hours, 0) AS basal_hours, coalesce(carbs, 0) AS carbs_g
FROM days LEFT JOIN basal USING (subject_id, day) LEFT JOIN sums USING (subject_id, day)
