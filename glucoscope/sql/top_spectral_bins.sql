-- Indices of the six strongest bins.
SELECT subject_id, meal_ts, fft_max_1, fft_max_2, fft_max_3, fft_max_4, fft_max_5, fft_max_6 FROM peaks
