SELECT DISTINCT batch_id, trip_id, route_num AS route_id, label AS service_key, direction
FROM judged_stops
WHERE rule IS NULL
