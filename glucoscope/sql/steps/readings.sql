-- One reading per subject and instant.
SELECT subject_id, ts, max(glucose) AS glucose FROM cgm WHERE ts IS NOT NULL GROUP BY subject_id, ts
