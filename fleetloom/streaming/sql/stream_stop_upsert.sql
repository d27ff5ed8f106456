-- raw_stops := decoded_stops
WITH live AS (
  SELECT DISTINCT ON (trip_id)
         trip_id, route_num AS route_id, label AS service_key, direction, msg_time AS updated_at
  FROM screened_stops
  WHERE rule IS NULL
  ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
SELECT * FROM live
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM latest_stops ANTI JOIN live USING (trip_id)
