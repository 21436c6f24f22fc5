-- Readings from half an hour before to two hours after an anchor.
SELECT e.subject_id, e.meal_ts, r.ts, r.glucose
FROM eligible e JOIN readings r
  ON r.subject_id = e.subject_id AND r.glucose IS NOT NULL
 AND r.ts >= e.anchor_ts - INTERVAL 30 MINUTE AND r.ts < e.anchor_ts + INTERVAL 2 HOUR
