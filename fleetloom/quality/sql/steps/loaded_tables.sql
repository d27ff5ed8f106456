SELECT table_name, batch_id, trip_id, tstamp, latitude, longitude, direction, speed, route_id,
       vehicle_id, service_key
FROM (
  SELECT 'BreadCrumb' AS table_name, * EXCLUDE (seq) FROM new_breadcrumbs
  UNION ALL BY NAME
  SELECT 'Trip' AS table_name, * EXCLUDE (seq) FROM new_trips
  UNION ALL BY NAME
  SELECT 'Stop' AS table_name, * FROM loaded_stops)
