-- Anchored meals of subjects with 30 meals or more.
SELECT * FROM anchors
WHERE subject_id IN (SELECT subject_id FROM meals GROUP BY subject_id HAVING count(*) >= 30)
