WITH routed AS (
  SELECT trip_id, tstamp, micros, latitude, longitude, route_id, stop.direction
  FROM track_points JOIN latest_stops AS stop USING (trip_id)
  WHERE located
), pairs AS (
  SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, route_id, direction, a.tstamp,
         2 * 6371000 * asin(sqrt(
           sin(radians(a.latitude - b.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(a.longitude - b.longitude) / 2) ^ 2)) AS distance_m
  FROM routed AS a JOIN routed AS b USING (route_id, direction)
  WHERE a.trip_id < b.trip_id AND abs(a.micros - b.micros) <= 5000000
)
SELECT trip_a, trip_b, route_id, direction, count(*) AS encounters, min(tstamp) AS first_time,
       min(distance_m) AS min_distance_m
FROM pairs
WHERE distance_m <= 100
GROUP BY ALL
