-- Every cut of a subject's daily means into two runs of 14 days or more; the one with the smallest squared error.
WITH days AS (
  SELECT subject_id, CAST(ts AS DATE) AS day, avg(glucose) AS mean FROM readings WHERE glucose IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 231
), cuts AS (
  SELECT c.subject_id, c.day AS shift_day, count(*) AS n_days,
         avg(d.mean) FILTER (WHERE d.day < c.day) AS mean_before, avg(d.mean) FILTER (WHERE d.day >= c.day) AS mean_after,
         var_pop(d.mean) FILTER (WHERE d.day < c.day) * count(*) FILTER (WHERE d.day < c.day)
           + var_pop(d.mean) FILTER (WHERE d.day >= c.day) * count(*) FILTER (WHERE d.day >= c.day) AS error,
         var_pop(d.mean) * count(*) AS uncut
  FROM days c JOIN days d USING (subject_id)
  GROUP BY c.subject_id, c.day HAVING count(*) FILTER (WHERE d.day < c.day) >= 14 AND count(*) FILTER (WHERE d.day >= c.day) >= 14
), best AS (SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY round(error, 6), shift_day) AS place FROM cuts)
SELECT subject_id, n_days, shift_day, mean_before, mean_after, CASE WHEN uncut = 0 THEN 0 ELSE 1 - error / uncut END AS explained, switch_ts
FROM best LEFT JOIN switches USING (subject_id) WHERE place = 1
