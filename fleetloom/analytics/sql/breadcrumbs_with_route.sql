SELECT reading.*, timezone('America/Los_Angeles', tstamp)::DATE AS local_date, vehicle_id, route_id,
       service_key, stop.direction AS trip_direction
FROM stored_breadcrumbs AS reading
LEFT JOIN latest_vehicles USING (trip_id)
LEFT JOIN latest_stops AS stop USING (trip_id)
