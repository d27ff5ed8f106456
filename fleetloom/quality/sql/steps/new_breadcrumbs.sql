SELECT batch_id, tstamp, latitude, longitude, direction, speed, trip_id, min(seq) AS seq
FROM clean_readings
GROUP BY ALL
