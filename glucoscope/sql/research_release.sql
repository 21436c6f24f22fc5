-- Readings under new identities and shifted by whole weeks; decade of birth and sex only where five persons share them.
WITH hashed AS (
  SELECT subject_id, sha256('release-1' || subject_id) AS h, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS decade, sex
  FROM subjects WHERE NOT is_demo AND subject_id IN (SELECT subject_id FROM readings)
), persons AS (SELECT *, count(*) OVER (PARTITION BY decade, sex) AS alike FROM hashed)
SELECT h[1:16] AS person, ts - (1 + CAST('0x' || h[17:24] AS BIGINT) % 52) * INTERVAL 7 DAY AS ts, glucose,
       CASE WHEN alike >= 5 THEN decade END AS birth_decade, CASE WHEN alike >= 5 THEN sex END AS sex
FROM readings JOIN persons USING (subject_id)
