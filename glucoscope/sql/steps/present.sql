-- Times of readings that have a value.
SELECT subject_id, ts FROM readings WHERE glucose IS NOT NULL
