SELECT batch_id, trip_id, route_num AS route_id, label AS service_key, direction, min(seq) AS seq
FROM judged_stops
WHERE rule IS NULL
GROUP BY ALL
