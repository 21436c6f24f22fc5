-- Mean and deviation of each feature.
SELECT count(*) AS n, avg(velocity_min) AS m_velocity_min, stddev_pop(velocity_min) AS s_velocity_min, avg(velocity_max) AS m_velocity_max, stddev_pop(velocity_max) AS s_velocity_max, avg(velocity_mean) AS m_velocity_mean, stddev_pop(velocity_mean) AS s_velocity_mean, avg(acceleration_min) AS m_acceleration_min, stddev_pop(acceleration_min) AS s_acceleration_min, avg(acceleration_max) AS m_acceleration_max, stddev_pop(acceleration_max) AS s_acceleration_max, avg(acceleration_mean) AS m_acceleration_mean, stddev_pop(acceleration_mean) AS s_acceleration_mean, avg(entropy) AS m_entropy, stddev_pop(entropy) AS s_entropy, avg(iqr) AS m_iqr, stddev_pop(iqr) AS s_iqr, avg(fft_max_1) AS m_fft_max_1, stddev_pop(fft_max_1) AS s_fft_max_1, avg(fft_max_2) AS m_fft_max_2, stddev_pop(fft_max_2) AS s_fft_max_2, avg(fft_max_3) AS m_fft_max_3, stddev_pop(fft_max_3) AS s_fft_max_3, avg(fft_max_4) AS m_fft_max_4, stddev_pop(fft_max_4) AS s_fft_max_4, avg(fft_max_5) AS m_fft_max_5, stddev_pop(fft_max_5) AS s_fft_max_5, avg(fft_max_6) AS m_fft_max_6, stddev_pop(fft_max_6) AS s_fft_max_6, avg(psd1) AS m_psd1, stddev_pop(psd1) AS s_psd1, avg(psd2) AS m_psd2, stddev_pop(psd2) AS s_psd2, avg(psd3) AS m_psd3, stddev_pop(psd3) AS s_psd3 FROM mf
