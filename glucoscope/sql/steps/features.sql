-- All features of a meal.
SELECT s.subject_id, s.meal_ts, s.label, v.velocity_min, v.velocity_max, v.velocity_mean,
       a.acceleration_min, a.acceleration_max, a.acceleration_mean, e.entropy, q.qiqr,
       p.fft_max_1, p.fft_max_2, p.fft_max_3, p.fft_max_4, p.fft_max_5, p.fft_max_6,
       p.mag_1, p.mag_2, p.mag_3, p.mag_4, p.mag_5, p.mag_6, d.psd1, d.psd2, d.psd3
FROM series s
JOIN vel v USING (subject_id, meal_ts) JOIN acc a USING (subject_id, meal_ts)
JOIN ent e USING (subject_id, meal_ts) JOIN quart q USING (subject_id, meal_ts)
JOIN peaks p USING (subject_id, meal_ts) JOIN psd d USING (subject_id, meal_ts)
