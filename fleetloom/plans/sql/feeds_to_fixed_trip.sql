SELECT trip_id, stop.route_id, trip.vehicle_id, stop.service_key, stop.direction
FROM new_trips AS trip JOIN loaded_stops AS stop USING (trip_id)
