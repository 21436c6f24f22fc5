-- All pairs of a subject's complete days by their 24 hourly means; the nearest other day of each.
WITH hours AS (
  SELECT subject_id, CAST(ts AS DATE) AS day, hour(ts) AS h, avg(glucose) AS mean FROM readings WHERE glucose IS NOT NULL GROUP BY ALL
), complete AS (SELECT subject_id, day FROM hours GROUP BY ALL HAVING count(*) = 24
), pairs AS (
  SELECT a.subject_id, a.day, b.day AS other, sqrt(avg((a.mean - b.mean) * (a.mean - b.mean))) AS apart
  FROM hours a JOIN hours b ON a.subject_id = b.subject_id AND a.h = b.h AND a.day <> b.day
  WHERE (b.subject_id, b.day) IN (SELECT (subject_id, day) FROM complete) GROUP BY ALL
), nearest AS (SELECT *, row_number() OVER (PARTITION BY subject_id, day ORDER BY round(apart, 6), other) AS place FROM pairs)
SELECT c.subject_id, c.day, other AS nearest_day, apart AS distance
FROM complete c LEFT JOIN nearest n ON n.subject_id = c.subject_id AND n.day = c.day AND place = 1
