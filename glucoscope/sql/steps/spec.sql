-- Fourier magnitudes of all thirty bins.
SELECT h.subject_id, h.meal_ts, b.bin, h.mag
FROM half h JOIN (SELECT unnest(range(30)) AS bin) b ON h.k = least(b.bin, 30 - b.bin)
