WITH crumb AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY batch_id, seq) AS id FROM new_breadcrumbs)
  QUALIFY tstamp IS NULL OR id = max(id) OVER (PARTITION BY trip_id, tstamp)
), trip AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY batch_id, seq) AS id FROM new_trips)
  QUALIFY route_id IS NULL OR id = max(id) OVER (PARTITION BY trip_id, route_id)
), stop AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY batch_id, seq) AS id FROM new_stops)
  QUALIFY id = max(id) OVER (PARTITION BY trip_id)
)
SELECT trip.id AS trip_row_id, stop.id AS stop_row_id, trip_id, stop.route_id, trip.vehicle_id,
       stop.service_key, stop.direction,
       count(crumb.id) AS breadcrumb_rows, max(crumb.id) AS last_breadcrumb_id
FROM trip JOIN stop USING (trip_id) LEFT JOIN crumb USING (trip_id)
GROUP BY ALL
