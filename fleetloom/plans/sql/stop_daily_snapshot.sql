SELECT batch_id, trip_id, route_num, direction, label AS service_key
FROM judged_stops
WHERE rule IS NULL
