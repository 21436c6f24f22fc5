-- Meals surviving each stage per subject with an intake.
SELECT i.subject_id, i.n AS n_intakes, coalesce(m.n, 0)::BIGINT AS n_isolated, coalesce(a.n, 0)::BIGINT AS n_anchored,
       coalesce(m.n >= 30, false) AS eligible, coalesce(c.n, 0)::BIGINT AS n_complete
FROM (SELECT subject_id, count(*)::BIGINT AS n FROM intakes GROUP BY 1) i
LEFT JOIN (SELECT subject_id, count(*) AS n FROM meals GROUP BY 1) m USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS n FROM anchors WHERE anchor_ts IS NOT NULL GROUP BY 1) a USING (subject_id)
LEFT JOIN (SELECT subject_id, count(*) AS n FROM series GROUP BY 1) c USING (subject_id)
