-- Squared error, purity and label entropy of the stand-in assignment.
WITH centres AS (
  SELECT (row_number() OVER (ORDER BY subject_id, meal_ts) - 1)::INTEGER AS cluster, velocity_min, velocity_max, velocity_mean, acceleration_min, acceleration_max, acceleration_mean, entropy, iqr, fft_max_1, fft_max_2, fft_max_3, fft_max_4, fft_max_5, fft_max_6, psd1, psd2, psd3
  FROM scaled ORDER BY subject_id, meal_ts LIMIT 7
),
assign AS (
  SELECT subject_id, meal_ts, label, cluster, sq_dist FROM (
    SELECT p.subject_id, p.meal_ts, p.label, q.cluster, (p.velocity_min - q.velocity_min) * (p.velocity_min - q.velocity_min) + (p.velocity_max - q.velocity_max) * (p.velocity_max - q.velocity_max) + (p.velocity_mean - q.velocity_mean) * (p.velocity_mean - q.velocity_mean) + (p.acceleration_min - q.acceleration_min) * (p.acceleration_min - q.acceleration_min) + (p.acceleration_max - q.acceleration_max) * (p.acceleration_max - q.acceleration_max) + (p.acceleration_mean - q.acceleration_mean) * (p.acceleration_mean - q.acceleration_mean) + (p.entropy - q.entropy) * (p.entropy - q.entropy) + (p.iqr - q.iqr) * (p.iqr - q.iqr) + (p.fft_max_1 - q.fft_max_1) * (p.fft_max_1 - q.fft_max_1) + (p.fft_max_2 - q.fft_max_2) * (p.fft_max_2 - q.fft_max_2) + (p.fft_max_3 - q.fft_max_3) * (p.fft_max_3 - q.fft_max_3) + (p.fft_max_4 - q.fft_max_4) * (p.fft_max_4 - q.fft_max_4) + (p.fft_max_5 - q.fft_max_5) * (p.fft_max_5 - q.fft_max_5) + (p.fft_max_6 - q.fft_max_6) * (p.fft_max_6 - q.fft_max_6) + (p.psd1 - q.psd1) * (p.psd1 - q.psd1) + (p.psd2 - q.psd2) * (p.psd2 - q.psd2) + (p.psd3 - q.psd3) * (p.psd3 - q.psd3) AS sq_dist,
           row_number() OVER (PARTITION BY p.subject_id, p.meal_ts ORDER BY (p.velocity_min - q.velocity_min) * (p.velocity_min - q.velocity_min) + (p.velocity_max - q.velocity_max) * (p.velocity_max - q.velocity_max) + (p.velocity_mean - q.velocity_mean) * (p.velocity_mean - q.velocity_mean) + (p.acceleration_min - q.acceleration_min) * (p.acceleration_min - q.acceleration_min) + (p.acceleration_max - q.acceleration_max) * (p.acceleration_max - q.acceleration_max) + (p.acceleration_mean - q.acceleration_mean) * (p.acceleration_mean - q.acceleration_mean) + (p.entropy - q.entropy) * (p.entropy - q.entropy) + (p.iqr - q.iqr) * (p.iqr - q.iqr) + (p.fft_max_1 - q.fft_max_1) * (p.fft_max_1 - q.fft_max_1) + (p.fft_max_2 - q.fft_max_2) * (p.fft_max_2 - q.fft_max_2) + (p.fft_max_3 - q.fft_max_3) * (p.fft_max_3 - q.fft_max_3) + (p.fft_max_4 - q.fft_max_4) * (p.fft_max_4 - q.fft_max_4) + (p.fft_max_5 - q.fft_max_5) * (p.fft_max_5 - q.fft_max_5) + (p.fft_max_6 - q.fft_max_6) * (p.fft_max_6 - q.fft_max_6) + (p.psd1 - q.psd1) * (p.psd1 - q.psd1) + (p.psd2 - q.psd2) * (p.psd2 - q.psd2) + (p.psd3 - q.psd3) * (p.psd3 - q.psd3), q.cluster) AS r
    FROM scaled p, centres q
  ) WHERE r = 1
),
ct AS (SELECT label, cluster, count(*) AS n FROM assign GROUP BY ALL),
n_all AS (SELECT count(*)::DOUBLE AS n FROM assign)
SELECT (SELECT sum(sq_dist) FROM assign) AS sse,
       (SELECT sum(m) FROM (SELECT max(n) AS m FROM ct GROUP BY cluster)) / nullif((SELECT n FROM n_all), 0) AS purity,
       CASE WHEN (SELECT n FROM n_all) > 0 THEN
         -(SELECT sum((s / (SELECT n FROM n_all)) * log2(s / (SELECT n FROM n_all))) FROM (SELECT sum(n) AS s FROM ct GROUP BY label)) END AS entropy
