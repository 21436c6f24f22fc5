-- Glucose two hours after each alarm and each word of a note, beside the usual change at that hour.
WITH r AS (SELECT subject_id, ts, glucose FROM readings WHERE glucose IS NOT NULL
), later AS (
  SELECT a.subject_id, a.ts, b.glucose - a.glucose AS change,
         row_number() OVER (PARTITION BY a.subject_id, a.ts ORDER BY abs(date_diff('second', a.ts + INTERVAL 2 HOUR, b.ts)), b.ts) AS place
  FROM r a JOIN r b ON b.subject_id = a.subject_id AND b.ts BETWEEN a.ts + INTERVAL 6900 SECOND AND a.ts + INTERVAL 7500 SECOND
), changes AS (SELECT r.subject_id, r.ts, change FROM r LEFT JOIN later l ON l.subject_id = r.subject_id AND l.ts = r.ts AND place = 1
), usual AS (SELECT subject_id, hour(ts) AS h, avg(change) AS usual FROM changes GROUP BY ALL
), entries AS (
  SELECT p.subject_id, p.alarm, p.event_marker, change, usual
  FROM pump p ASOF JOIN changes c ON c.subject_id = p.subject_id AND c.ts <= p.ts
  JOIN usual u ON u.subject_id = c.subject_id AND u.h = hour(c.ts)
  WHERE date_diff('second', c.ts, p.ts) <= 300 AND change IS NOT NULL
), terms AS (
  SELECT 'alarm' AS kind, trim(lower(alarm), E' \t\n\r') AS term, subject_id, change, usual FROM entries
  UNION ALL
  SELECT 'note', unnest(list_distinct(regexp_extract_all(lower(event_marker), '[\pL\pM\p{Nd}]+'))), subject_id, change, usual FROM entries
)
SELECT kind, term, count(*) AS n_events, count(DISTINCT subject_id) AS n_subjects, avg(change) AS mean_change, avg(usual) AS mean_usual
FROM terms WHERE term <> '' GROUP BY ALL
