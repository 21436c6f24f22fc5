-- Exact DBSCAN of embeddings on their first four values: eps 0.7, 4 points per core.
WITH RECURSIVE vec AS (  SELECT vec_id, label, CAST(embedding[1] AS DOUBLE) AS x0, CAST(embedding[2] AS DOUBLE) AS x1, CAST(embedding[3] AS DOUBLE) AS x2, CAST(embedding[4] AS DOUBLE) AS x3 FROM embeddings),
pts_id AS (SELECT row_number() OVER (ORDER BY vec_id) AS id, * FROM vec),
pairs AS (
  SELECT p.id AS a, q.id AS b FROM pts_id p JOIN pts_id q ON p.id <> q.id
  WHERE p.x0 IS NOT NULL AND q.x0 IS NOT NULL AND NOT isnan(p.x0) AND NOT isnan(q.x0) AND p.x1 IS NOT NULL AND q.x1 IS NOT NULL AND NOT isnan(p.x1) AND NOT isnan(q.x1) AND p.x2 IS NOT NULL AND q.x2 IS NOT NULL AND NOT isnan(p.x2) AND NOT isnan(q.x2) AND p.x3 IS NOT NULL AND q.x3 IS NOT NULL AND NOT isnan(p.x3) AND NOT isnan(q.x3)
    AND (p.x0 - q.x0) * (p.x0 - q.x0) + (p.x1 - q.x1) * (p.x1 - q.x1) + (p.x2 - q.x2) * (p.x2 - q.x2) + (p.x3 - q.x3) * (p.x3 - q.x3) <= 0.7 * 0.7
),
nb AS (
  SELECT p.id, 1 + count(x.b) AS n_neighbours FROM pts_id p LEFT JOIN pairs x ON x.a = p.id
  WHERE p.x0 IS NOT NULL AND NOT isnan(p.x0) AND p.x1 IS NOT NULL AND NOT isnan(p.x1) AND p.x2 IS NOT NULL AND NOT isnan(p.x2) AND p.x3 IS NOT NULL AND NOT isnan(p.x3)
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
SELECT vec_id, label, cluster, role FROM labelled
