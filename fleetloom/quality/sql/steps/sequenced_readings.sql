-- The rules that compare a record with others: repeats, then odometers.
WITH once AS (
  SELECT * REPLACE (coalesce(rule, if(row_number() OVER copies > 1, 'repeat', NULL)) AS rule)
  FROM screened_readings
  WINDOW copies AS (
    PARTITION BY batch_id, rule, trip_id, stop_event_id, service_date, vehicle_id, meters, act_time,
                 speed, direction, radio_quality, longitude, latitude, satellites, gps_hdop,
                 schedule_deviation
    ORDER BY seq)
), compared AS (
  SELECT *, meters IS NULL OR meters < lag(meters) OVER trip AS falls
  FROM once
  WINDOW trip AS (PARTITION BY batch_id, rule, trip_id ORDER BY seq)
)
SELECT * REPLACE (
  coalesce(rule, if(trip_id IS NOT NULL AND bool_or(falls) OVER trip, 'odometer', NULL)) AS rule)
FROM compared
WINDOW trip AS (PARTITION BY batch_id, rule, trip_id)
