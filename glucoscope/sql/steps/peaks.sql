-- The six strongest bins and magnitudes.
SELECT subject_id, meal_ts,
       max(bin) FILTER (WHERE rb = 1)::INTEGER AS fft_max_1, max(bin) FILTER (WHERE rb = 2)::INTEGER AS fft_max_2,
       max(bin) FILTER (WHERE rb = 3)::INTEGER AS fft_max_3, max(bin) FILTER (WHERE rb = 4)::INTEGER AS fft_max_4,
       max(bin) FILTER (WHERE rb = 5)::INTEGER AS fft_max_5, max(bin) FILTER (WHERE rb = 6)::INTEGER AS fft_max_6,
       max(mag) FILTER (WHERE rm = 1) AS mag_1, max(mag) FILTER (WHERE rm = 2) AS mag_2,
       max(mag) FILTER (WHERE rm = 3) AS mag_3, max(mag) FILTER (WHERE rm = 4) AS mag_4,
       max(mag) FILTER (WHERE rm = 5) AS mag_5, max(mag) FILTER (WHERE rm = 6) AS mag_6
FROM ranked GROUP BY ALL
