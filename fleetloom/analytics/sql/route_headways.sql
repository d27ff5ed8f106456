WITH departures AS (
  SELECT *, (epoch_us(start_time) - lag(epoch_us(start_time)) OVER day) / 1e6 AS headway
  FROM timed_trips JOIN latest_stops USING (trip_id)
  WHERE route_id IS NOT NULL AND direction IS NOT NULL
  WINDOW day AS (PARTITION BY route_id, direction, local_date ORDER BY start_time)
)
SELECT route_id, direction, local_date, count(*) AS trips, avg(headway) AS mean_headway_s,
       max(headway) AS max_headway_s, stddev_pop(headway) AS sd_headway_s
FROM departures
GROUP BY ALL
