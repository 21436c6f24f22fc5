-- The 17 features that are clustered.
SELECT subject_id, meal_ts, label, velocity_min, velocity_max, velocity_mean, acceleration_min, acceleration_max,
       acceleration_mean, entropy, entropy AS iqr, fft_max_1::DOUBLE AS fft_max_1, fft_max_2::DOUBLE AS fft_max_2, fft_max_3::DOUBLE AS fft_max_3, fft_max_4::DOUBLE AS fft_max_4, fft_max_5::DOUBLE AS fft_max_5, fft_max_6::DOUBLE AS fft_max_6, psd1, psd2, psd3
FROM features
