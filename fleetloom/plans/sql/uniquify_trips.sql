SELECT * FROM stored_trips
QUALIFY trip_id IS NULL OR route_id IS NULL OR id = max(id) OVER (PARTITION BY trip_id, route_id)
