SELECT seq, trip_id, stop_event_id, service_date, vehicle_id, meters, act_time, speed, direction,
       latitude, longitude, satellites, tstamp, day_class, junk_fields
FROM typed_readings
