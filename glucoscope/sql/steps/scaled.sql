-- Features with mean 0 and deviation 1.
SELECT subject_id, meal_ts, label, CASE WHEN s_velocity_min = 0 THEN 0.0 ELSE (velocity_min - m_velocity_min) / s_velocity_min END AS velocity_min, CASE WHEN s_velocity_max = 0 THEN 0.0 ELSE (velocity_max - m_velocity_max) / s_velocity_max END AS velocity_max, CASE WHEN s_velocity_mean = 0 THEN 0.0 ELSE (velocity_mean - m_velocity_mean) / s_velocity_mean END AS velocity_mean, CASE WHEN s_acceleration_min = 0 THEN 0.0 ELSE (acceleration_min - m_acceleration_min) / s_acceleration_min END AS acceleration_min, CASE WHEN s_acceleration_max = 0 THEN 0.0 ELSE (acceleration_max - m_acceleration_max) / s_acceleration_max END AS acceleration_max, CASE WHEN s_acceleration_mean = 0 THEN 0.0 ELSE (acceleration_mean - m_acceleration_mean) / s_acceleration_mean END AS acceleration_mean, CASE WHEN s_entropy = 0 THEN 0.0 ELSE (entropy - m_entropy) / s_entropy END AS entropy, CASE WHEN s_iqr = 0 THEN 0.0 ELSE (iqr - m_iqr) / s_iqr END AS iqr, CASE WHEN s_fft_max_1 = 0 THEN 0.0 ELSE (fft_max_1 - m_fft_max_1) / s_fft_max_1 END AS fft_max_1, CASE WHEN s_fft_max_2 = 0 THEN 0.0 ELSE (fft_max_2 - m_fft_max_2) / s_fft_max_2 END AS fft_max_2, CASE WHEN s_fft_max_3 = 0 THEN 0.0 ELSE (fft_max_3 - m_fft_max_3) / s_fft_max_3 END AS fft_max_3, CASE WHEN s_fft_max_4 = 0 THEN 0.0 ELSE (fft_max_4 - m_fft_max_4) / s_fft_max_4 END AS fft_max_4, CASE WHEN s_fft_max_5 = 0 THEN 0.0 ELSE (fft_max_5 - m_fft_max_5) / s_fft_max_5 END AS fft_max_5, CASE WHEN s_fft_max_6 = 0 THEN 0.0 ELSE (fft_max_6 - m_fft_max_6) / s_fft_max_6 END AS fft_max_6, CASE WHEN s_psd1 = 0 THEN 0.0 ELSE (psd1 - m_psd1) / s_psd1 END AS psd1, CASE WHEN s_psd2 = 0 THEN 0.0 ELSE (psd2 - m_psd2) / s_psd2 END AS psd2, CASE WHEN s_psd3 = 0 THEN 0.0 ELSE (psd3 - m_psd3) / s_psd3 END AS psd3
FROM mf, st
