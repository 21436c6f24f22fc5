-- Label-by-cluster counts with noise as -1.
WITH RECURSIVE pts_id AS (SELECT row_number() OVER (ORDER BY subject_id, meal_ts) AS id, * FROM scaled),
pairs AS (
  SELECT p.id AS a, q.id AS b FROM pts_id p JOIN pts_id q ON p.id <> q.id
  WHERE p.velocity_min IS NOT NULL AND q.velocity_min IS NOT NULL AND NOT isnan(p.velocity_min) AND NOT isnan(q.velocity_min) AND p.velocity_max IS NOT NULL AND q.velocity_max IS NOT NULL AND NOT isnan(p.velocity_max) AND NOT isnan(q.velocity_max) AND p.velocity_mean IS NOT NULL AND q.velocity_mean IS NOT NULL AND NOT isnan(p.velocity_mean) AND NOT isnan(q.velocity_mean) AND p.acceleration_min IS NOT NULL AND q.acceleration_min IS NOT NULL AND NOT isnan(p.acceleration_min) AND NOT isnan(q.acceleration_min) AND p.acceleration_max IS NOT NULL AND q.acceleration_max IS NOT NULL AND NOT isnan(p.acceleration_max) AND NOT isnan(q.acceleration_max) AND p.acceleration_mean IS NOT NULL AND q.acceleration_mean IS NOT NULL AND NOT isnan(p.acceleration_mean) AND NOT isnan(q.acceleration_mean) AND p.entropy IS NOT NULL AND q.entropy IS NOT NULL AND NOT isnan(p.entropy) AND NOT isnan(q.entropy) AND p.iqr IS NOT NULL AND q.iqr IS NOT NULL AND NOT isnan(p.iqr) AND NOT isnan(q.iqr) AND p.fft_max_1 IS NOT NULL AND q.fft_max_1 IS NOT NULL AND NOT isnan(p.fft_max_1) AND NOT isnan(q.fft_max_1) AND p.fft_max_2 IS NOT NULL AND q.fft_max_2 IS NOT NULL AND NOT isnan(p.fft_max_2) AND NOT isnan(q.fft_max_2) AND p.fft_max_3 IS NOT NULL AND q.fft_max_3 IS NOT NULL AND NOT isnan(p.fft_max_3) AND NOT isnan(q.fft_max_3) AND p.fft_max_4 IS NOT NULL AND q.fft_max_4 IS NOT NULL AND NOT isnan(p.fft_max_4) AND NOT isnan(q.fft_max_4) AND p.fft_max_5 IS NOT NULL AND q.fft_max_5 IS NOT NULL AND NOT isnan(p.fft_max_5) AND NOT isnan(q.fft_max_5) AND p.fft_max_6 IS NOT NULL AND q.fft_max_6 IS NOT NULL AND NOT isnan(p.fft_max_6) AND NOT isnan(q.fft_max_6) AND p.psd1 IS NOT NULL AND q.psd1 IS NOT NULL AND NOT isnan(p.psd1) AND NOT isnan(q.psd1) AND p.psd2 IS NOT NULL AND q.psd2 IS NOT NULL AND NOT isnan(p.psd2) AND NOT isnan(q.psd2) AND p.psd3 IS NOT NULL AND q.psd3 IS NOT NULL AND NOT isnan(p.psd3) AND NOT isnan(q.psd3)
    AND (p.velocity_min - q.velocity_min) * (p.velocity_min - q.velocity_min) + (p.velocity_max - q.velocity_max) * (p.velocity_max - q.velocity_max) + (p.velocity_mean - q.velocity_mean) * (p.velocity_mean - q.velocity_mean) + (p.acceleration_min - q.acceleration_min) * (p.acceleration_min - q.acceleration_min) + (p.acceleration_max - q.acceleration_max) * (p.acceleration_max - q.acceleration_max) + (p.acceleration_mean - q.acceleration_mean) * (p.acceleration_mean - q.acceleration_mean) + (p.entropy - q.entropy) * (p.entropy - q.entropy) + (p.iqr - q.iqr) * (p.iqr - q.iqr) + (p.fft_max_1 - q.fft_max_1) * (p.fft_max_1 - q.fft_max_1) + (p.fft_max_2 - q.fft_max_2) * (p.fft_max_2 - q.fft_max_2) + (p.fft_max_3 - q.fft_max_3) * (p.fft_max_3 - q.fft_max_3) + (p.fft_max_4 - q.fft_max_4) * (p.fft_max_4 - q.fft_max_4) + (p.fft_max_5 - q.fft_max_5) * (p.fft_max_5 - q.fft_max_5) + (p.fft_max_6 - q.fft_max_6) * (p.fft_max_6 - q.fft_max_6) + (p.psd1 - q.psd1) * (p.psd1 - q.psd1) + (p.psd2 - q.psd2) * (p.psd2 - q.psd2) + (p.psd3 - q.psd3) * (p.psd3 - q.psd3) <= 1.4 * 1.4
),
nb AS (
  SELECT p.id, 1 + count(x.b) AS n_neighbours FROM pts_id p LEFT JOIN pairs x ON x.a = p.id
  WHERE p.velocity_min IS NOT NULL AND NOT isnan(p.velocity_min) AND p.velocity_max IS NOT NULL AND NOT isnan(p.velocity_max) AND p.velocity_mean IS NOT NULL AND NOT isnan(p.velocity_mean) AND p.acceleration_min IS NOT NULL AND NOT isnan(p.acceleration_min) AND p.acceleration_max IS NOT NULL AND NOT isnan(p.acceleration_max) AND p.acceleration_mean IS NOT NULL AND NOT isnan(p.acceleration_mean) AND p.entropy IS NOT NULL AND NOT isnan(p.entropy) AND p.iqr IS NOT NULL AND NOT isnan(p.iqr) AND p.fft_max_1 IS NOT NULL AND NOT isnan(p.fft_max_1) AND p.fft_max_2 IS NOT NULL AND NOT isnan(p.fft_max_2) AND p.fft_max_3 IS NOT NULL AND NOT isnan(p.fft_max_3) AND p.fft_max_4 IS NOT NULL AND NOT isnan(p.fft_max_4) AND p.fft_max_5 IS NOT NULL AND NOT isnan(p.fft_max_5) AND p.fft_max_6 IS NOT NULL AND NOT isnan(p.fft_max_6) AND p.psd1 IS NOT NULL AND NOT isnan(p.psd1) AND p.psd2 IS NOT NULL AND NOT isnan(p.psd2) AND p.psd3 IS NOT NULL AND NOT isnan(p.psd3)
  GROUP BY p.id
),
cores AS (SELECT id FROM nb WHERE n_neighbours >= 4),
core_edges AS (SELECT a, b FROM pairs WHERE a IN (SELECT id FROM cores) AND b IN (SELECT id FROM cores)),
reach(node, root) AS (
  SELECT id, id FROM cores
  UNION
  SELECT e.b, r.root FROM reach r JOIN core_edges e ON e.a = r.node
),
comp AS (SELECT node, min(root) AS root FROM reach GROUP BY node),
numbered AS (SELECT root, (dense_rank() OVER (ORDER BY root) - 1)::INTEGER AS cid FROM (SELECT DISTINCT root FROM comp)),
core_cluster AS (SELECT c.node AS id, n.cid FROM comp c JOIN numbered n USING (root)),
border AS (
  SELECT x.a AS id, min(cc.cid) AS cid FROM pairs x JOIN core_cluster cc ON cc.id = x.b
  WHERE x.a NOT IN (SELECT id FROM cores) GROUP BY x.a
),
labelled AS (
  SELECT p.*, coalesce(cc.cid, b.cid, -1)::INTEGER AS cluster,
         CASE WHEN cc.cid IS NOT NULL THEN 'core' WHEN b.cid IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
         coalesce(nb.n_neighbours, 0)::BIGINT AS n_neighbours
  FROM pts_id p LEFT JOIN core_cluster cc ON cc.id = p.id LEFT JOIN border b ON b.id = p.id LEFT JOIN nb ON nb.id = p.id
)
SELECT label, cluster, count(*)::BIGINT AS n FROM labelled GROUP BY label, cluster
