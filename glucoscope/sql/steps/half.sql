-- Fourier magnitudes up to the middle bin.
SELECT p.subject_id, p.meal_ts, k.k,
       sqrt(pow(sum(p.x * cos(2 * pi() * p.j * k.k / 30)), 2) + pow(sum(p.x * sin(2 * pi() * p.j * k.k / 30)), 2)) AS mag
FROM pts p, (SELECT unnest(range(16)) AS k) k GROUP BY ALL
