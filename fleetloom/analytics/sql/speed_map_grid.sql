SELECT cell_y, cell_x, if(isodow(local_time) > 5, dayname(local_time), 'Weekday') AS day_class,
       count(*) AS points, count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed,
       median(speed) AS median_speed
FROM speeds_in_cells
GROUP BY ALL
