WITH stacked AS (
  SELECT trip_id, 'breadcrumb' AS source FROM stored_breadcrumbs
  UNION ALL BY NAME SELECT trip_id, 'trip' AS source, vehicle_id FROM stored_trips
  UNION ALL BY NAME SELECT trip_id, 'stop' AS source, route_id FROM stored_stops
)
SELECT trip_id, count(*) FILTER (source = 'breadcrumb') AS breadcrumb_rows,
       count(*) FILTER (source = 'trip') AS trip_rows,
       count(*) FILTER (source = 'stop') AS stop_rows,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT route_id) AS routes,
       CASE WHEN trip_rows = 0 AND stop_rows = 0 THEN 'breadcrumbs_only'
            WHEN stop_rows = 0 THEN 'no_stop'
            WHEN trip_rows = 0 THEN 'no_trip'
            WHEN trip_rows * stop_rows > 1 THEN 'multiplied'
            ELSE 'matched' END AS finding
FROM stacked
WHERE trip_id IS NOT NULL
GROUP BY trip_id
