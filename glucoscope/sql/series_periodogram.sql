-- One-sided power spectrum of each meal series.
SELECT subject_id, meal_ts, power FROM psd
