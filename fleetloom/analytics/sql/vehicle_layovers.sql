SELECT trip_id, vehicle_id, start_time, end_time, lag(trip_id) OVER duty AS previous_trip_id,
       (epoch_us(start_time) - epoch_us(lag(end_time) OVER duty)) / 1e6 AS layover_s,
       coalesce(max(end_time) OVER (duty ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                > start_time, false) AS overlapping
FROM timed_trips JOIN latest_vehicles USING (trip_id)
WHERE vehicle_id IS NOT NULL
WINDOW duty AS (PARTITION BY vehicle_id ORDER BY start_time, trip_id)
