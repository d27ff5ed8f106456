SELECT batch_id, trip_id, count(*) AS records, avg(satellites) AS mean_satellites,
       max(meters) - min(meters) AS odometer_span,
       list_sort(list_distinct(list(vehicle_id))) AS vehicles,
       coalesce(mean_satellites <= 8, true) AS few_satellites,
       odometer_span > 300000 AS too_far,
       len(vehicles) > 1 AS many_vehicles
FROM judged_readings
WHERE trip_id IS NOT NULL AND coalesce(rule, 'clock_time') = 'clock_time'
GROUP BY batch_id, trip_id
