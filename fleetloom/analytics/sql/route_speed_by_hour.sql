SELECT route_id, stop.direction, service_key, hour(local_time)::INT AS local_hour,
       count(*) AS points, count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed,
       max(speed) AS max_speed, avg((speed = 0)::INT) AS standing_share
FROM track_points JOIN latest_stops AS stop USING (trip_id)
WHERE plausible AND route_id IS NOT NULL AND stop.direction IS NOT NULL AND service_key IS NOT NULL
GROUP BY ALL
