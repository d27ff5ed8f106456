WITH lengths AS (SELECT trip_id, sum(distance_m) AS length_m FROM track_legs GROUP BY trip_id)
SELECT trip_id, vehicle_id, route_id, count(*) AS points, min(tstamp) AS start_time,
       max(tstamp) AS end_time, (max(micros) - min(micros)) / 1e6 AS duration_s,
       coalesce(max(length_m), 0) AS distance_m,
       avg(speed) FILTER (plausible) AS mean_speed, max(speed) FILTER (plausible) AS max_speed
FROM track_points
LEFT JOIN lengths USING (trip_id)
LEFT JOIN latest_vehicles USING (trip_id)
LEFT JOIN latest_stops USING (trip_id)
GROUP BY ALL
