SELECT DISTINCT ON (trip_id) * FROM stored_stops WHERE trip_id IS NOT NULL ORDER BY id DESC
