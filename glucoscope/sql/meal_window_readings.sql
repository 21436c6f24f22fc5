-- Readings from 30 minutes before to 2 hours after each eligible meal's anchor.
SELECT subject_id, meal_ts, ts, glucose FROM win
