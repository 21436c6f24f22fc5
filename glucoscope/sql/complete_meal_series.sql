-- Thirty thinned readings in time order per complete window.
SELECT subject_id, meal_ts, label, series FROM series
