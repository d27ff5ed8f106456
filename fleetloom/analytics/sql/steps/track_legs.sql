-- Each located point with the way from its trip's located point before.
SELECT *, lag(micros) OVER track AS from_micros, lag(latitude) OVER track AS from_latitude,
       lag(longitude) OVER track AS from_longitude,
       (micros - from_micros) / 1e6 AS gap_s,
       2 * 6371000 * asin(sqrt(
         sin(radians(latitude - from_latitude) / 2) ^ 2
         + cos(radians(latitude)) * cos(radians(from_latitude))
           * sin(radians(longitude - from_longitude) / 2) ^ 2)) AS distance_m
FROM track_points
WHERE located
WINDOW track AS (PARTITION BY trip_id ORDER BY tstamp)
