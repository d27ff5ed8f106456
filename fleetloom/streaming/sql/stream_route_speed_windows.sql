WITH routes AS (
  SELECT trip_id, arg_max(route_num, seq) AS route_id
  FROM typed_stops
  WHERE route_num IS NOT NULL
  GROUP BY trip_id
), in_periods AS (
  SELECT route_id, speed,
         to_timestamp(floor(epoch(tstamp) / 300) * 300 - unnest([0, 300, 600])) AS period_start
  FROM typed_readings JOIN routes USING (trip_id)
  WHERE tstamp IS NOT NULL AND act_time >= 0 AND speed >= 0 AND speed < 80
)
SELECT route_id, period_start, count(*) AS readings, avg(speed) AS mean_speed,
       max(speed) AS max_speed
FROM in_periods
GROUP BY ALL
