-- Six largest magnitudes.
SELECT subject_id, meal_ts, mag_1, mag_2, mag_3, mag_4, mag_5, mag_6 FROM peaks
