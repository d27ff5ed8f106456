SELECT * FROM stored_stops
QUALIFY trip_id IS NULL OR id = max(id) OVER (PARTITION BY trip_id)
