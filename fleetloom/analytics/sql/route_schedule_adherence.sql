WITH once AS (
  SELECT DISTINCT ON (trip_id, service_date, act_time) *
  FROM clean_readings
  WHERE trip_id IS NOT NULL AND service_date IS NOT NULL
  ORDER BY seq DESC
), routes AS (
  SELECT trip_id, arg_max_null(route_num, seq) AS route_id
  FROM judged_stops
  WHERE rule IS NULL
  GROUP BY trip_id
)
SELECT route_id, service_date, count(*) AS readings, count(*) FILTER (deviation < -60) AS early,
       count(*) FILTER (deviation BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (deviation > 300) AS late, avg(deviation) AS mean_deviation
FROM once JOIN routes USING (trip_id)
WHERE deviation IS NOT NULL AND route_id IS NOT NULL
GROUP BY ALL
