SELECT trip.id AS trip_row_id, trip_id, stop.route_id, trip.vehicle_id, stop.service_key,
       stop.direction
FROM stored_trips AS trip JOIN latest_stops AS stop USING (trip_id)
WHERE (stop.service_key IS NULL OR stop.service_key IN ('Weekday', 'Saturday', 'Sunday'))
  AND (trip.route_id IS NULL
       OR trip.id IN (SELECT max(id) FROM stored_trips GROUP BY trip_id, route_id))
