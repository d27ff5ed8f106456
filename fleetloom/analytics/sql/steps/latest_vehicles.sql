SELECT DISTINCT ON (trip_id) trip_id, vehicle_id
FROM stored_trips
WHERE trip_id IS NOT NULL
ORDER BY id DESC
