SELECT DISTINCT ON (vehicle_id) vehicle_id, tstamp, latitude, longitude, direction, speed, trip_id
FROM typed_readings
WHERE vehicle_id IS NOT NULL AND tstamp IS NOT NULL AND act_time >= 0
  AND latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY tstamp DESC, seq DESC
