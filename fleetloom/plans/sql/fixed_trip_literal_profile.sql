-- screened_readings := literally_screened_readings
SELECT trip.*, stop.service_key, stop.direction, stop.trip_id IS NOT NULL AS in_view
FROM (
  SELECT DISTINCT batch_id, trip_id, stop_event_id * 0 AS route_id, vehicle_id,
         day_class AS trip_service_key, direction * 0 AS trip_direction
  FROM literally_clean_readings) AS trip
LEFT JOIN literally_loaded_stops AS stop ON trip.trip_id = stop.trip_id
