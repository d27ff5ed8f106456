WITH marked AS (
  SELECT *,
         speed = 0 AND lag(speed) OVER track = 0 AND micros - lag(micros) OVER track <= 30000000
           AS continues
  FROM track_points
  WINDOW track AS (PARTITION BY trip_id ORDER BY tstamp)
), numbered AS (
  SELECT *,
         count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY trip_id ORDER BY tstamp) AS run
  FROM marked
)
SELECT trip_id, min(tstamp) AS start_time, max(tstamp) AS end_time, count(*) AS points,
       (max(micros) - min(micros)) / 1e6 AS dwell_s,
       avg(latitude) FILTER (located) AS latitude, avg(longitude) FILTER (located) AS longitude
FROM numbered
GROUP BY trip_id, run
HAVING count(*) >= 2
