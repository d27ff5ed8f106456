-- screened_readings := literally_screened_readings
SELECT DISTINCT batch_id, tstamp, latitude, longitude, direction, speed, trip_id
FROM literally_clean_readings
