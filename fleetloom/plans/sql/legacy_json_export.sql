-- raw_readings := decoded_readings
SELECT response_id, record_no, service_date + to_seconds(typed.act_time) AS tstamp,
       latitude, longitude, typed.direction,
       if(speed IS NULL, NULL, try_cast(velocity AS DOUBLE)) AS speed,
       trip_id, stop_event_id AS route_id, typed.vehicle_id,
       service_date + to_seconds(typed.act_time) AS service_key
FROM typed_readings AS typed JOIN raw_readings USING (seq)
