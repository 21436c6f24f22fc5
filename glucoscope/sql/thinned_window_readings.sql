-- Window readings whose next window reading is at least 300 s later, or last.
SELECT subject_id, meal_ts, ts, glucose FROM thin
