-- Meal features with a true interquartile range and peak magnitudes.
SELECT subject_id, meal_ts, label, velocity_min, velocity_max, velocity_mean, acceleration_min, acceleration_max,
       acceleration_mean, entropy, qiqr AS iqr, mag_1 AS fft_max_1, mag_2 AS fft_max_2, mag_3 AS fft_max_3,
       mag_4 AS fft_max_4, mag_5 AS fft_max_5, mag_6 AS fft_max_6, psd1, psd2, psd3
FROM features
