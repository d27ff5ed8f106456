-- raw_readings := decoded_readings
SELECT c.*, vehicle_id, tstamp, latitude, longitude, act_time - arrival_s AS gap_s
FROM reported_calls AS c
LEFT JOIN clean_readings AS r ON r.trip_id = c.trip_id AND abs(act_time::BIGINT - arrival_s) <= 30
QUALIFY row_number() OVER (PARTITION BY c.trip_id, row_no ORDER BY abs(gap_s), gap_s, seq DESC) = 1
