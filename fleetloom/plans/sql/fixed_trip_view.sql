SELECT trip_id, stop.route_id, trip.vehicle_id, stop.service_key, stop.direction,
       trip.route_id AS trip_route_id
FROM stored_trips AS trip JOIN stored_stops AS stop USING (trip_id)
WHERE stop.service_key IS NULL OR stop.service_key IN ('Weekday', 'Saturday', 'Sunday')
