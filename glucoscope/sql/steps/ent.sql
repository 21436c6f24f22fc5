-- Entropy in bits of each series.
SELECT p.subject_id, p.meal_ts,
       -sum(CASE WHEN p.x = 0 THEN 0 ELSE (p.x / t.s) * log2(p.x / t.s) END) AS entropy
FROM pts p JOIN tot t USING (subject_id, meal_ts) GROUP BY ALL
