-- Isolated meals with the first later non-missing reading and the 20 g label.
SELECT subject_id, meal_ts, anchor_ts, carbs, label FROM anchors
