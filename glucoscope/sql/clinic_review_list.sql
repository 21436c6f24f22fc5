-- The latest 14 days of each subject against the 14 before, largest loss of time in range first.
WITH days AS (
  SELECT subject_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE glucose >= 70 AND glucose <= 180) * 100 / 288 AS ok,
         count(*) FILTER (WHERE glucose < 70) * 100 / 288 AS low, max(CAST(ts AS DATE)) OVER (PARTITION BY subject_id) AS last_day
  FROM readings WHERE glucose IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subjects WHERE is_demo)
  GROUP BY subject_id, CAST(ts AS DATE) HAVING count(*) >= 231
), spans AS (
  SELECT subject_id, last_day,
         count(*) FILTER (WHERE day > last_day - 14) AS days_recent, count(*) FILTER (WHERE day BETWEEN last_day - 27 AND last_day - 14) AS days_previous,
         avg(ok) FILTER (WHERE day > last_day - 14) AS in_range_recent, avg(ok) FILTER (WHERE day BETWEEN last_day - 27 AND last_day - 14) AS in_range_previous,
         avg(low) FILTER (WHERE day > last_day - 14) AS hypo_recent, avg(low) FILTER (WHERE day BETWEEN last_day - 27 AND last_day - 14) AS hypo_previous
  FROM days GROUP BY ALL
)
SELECT *, in_range_recent - in_range_previous AS change,
       row_number() OVER (ORDER BY round(in_range_recent - in_range_previous, 6) NULLS LAST, subject_id) AS place
FROM spans
