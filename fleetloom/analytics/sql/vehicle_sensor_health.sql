SELECT vehicle_id, count(*) AS records, count(*) FILTER (rule = 'no_position') AS no_position,
       count(*) FILTER (rule = 'speed_limit') AS speed_limit,
       count(*) FILTER (rule = 'odometer') AS odometer, count(rule) / count(*) AS dropped_share,
       avg(satellites) AS mean_satellites, avg(hdop) AS mean_hdop
FROM judged_readings
WHERE vehicle_id IS NOT NULL
GROUP BY vehicle_id
