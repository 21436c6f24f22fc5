-- Mean, population deviation and count per feature.
SELECT * FROM (
SELECT 'velocity_min' AS feature, m_velocity_min AS mean, s_velocity_min AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'velocity_max' AS feature, m_velocity_max AS mean, s_velocity_max AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'velocity_mean' AS feature, m_velocity_mean AS mean, s_velocity_mean AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'acceleration_min' AS feature, m_acceleration_min AS mean, s_acceleration_min AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'acceleration_max' AS feature, m_acceleration_max AS mean, s_acceleration_max AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'acceleration_mean' AS feature, m_acceleration_mean AS mean, s_acceleration_mean AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'entropy' AS feature, m_entropy AS mean, s_entropy AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'iqr' AS feature, m_iqr AS mean, s_iqr AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'fft_max_1' AS feature, m_fft_max_1 AS mean, s_fft_max_1 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'fft_max_2' AS feature, m_fft_max_2 AS mean, s_fft_max_2 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'fft_max_3' AS feature, m_fft_max_3 AS mean, s_fft_max_3 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'fft_max_4' AS feature, m_fft_max_4 AS mean, s_fft_max_4 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'fft_max_5' AS feature, m_fft_max_5 AS mean, s_fft_max_5 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'fft_max_6' AS feature, m_fft_max_6 AS mean, s_fft_max_6 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'psd1' AS feature, m_psd1 AS mean, s_psd1 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'psd2' AS feature, m_psd2 AS mean, s_psd2 AS sigma, n::BIGINT AS n FROM st
  UNION ALL SELECT 'psd3' AS feature, m_psd3 AS mean, s_psd3 AS sigma, n::BIGINT AS n FROM st
) WHERE n > 0
