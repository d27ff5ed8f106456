SELECT batch_id, trip_id, stop_event_id * 0 AS route_id, vehicle_id, day_class AS service_key,
       0 AS direction, min(seq) AS seq
FROM clean_readings
GROUP BY ALL
