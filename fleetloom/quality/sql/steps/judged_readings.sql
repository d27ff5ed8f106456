-- Every record with the first rule that it fails, or null.
SELECT * REPLACE (
  CASE WHEN rule IS NOT NULL THEN rule
       WHEN direction NOT BETWEEN 0 AND 359 THEN 'heading_range'
       WHEN act_time IS NULL OR act_time < 0 THEN 'clock_time'
  END AS rule)
FROM sequenced_readings
