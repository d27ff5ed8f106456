WITH counted AS (
  SELECT *, count(DISTINCT route_num) OVER (PARTITION BY batch_id, trip_id) AS routes
  FROM screened_stops
  WHERE rule IS NULL
), routed AS (
  SELECT * FROM counted QUALIFY routes = 1 OR max(routes) OVER (PARTITION BY batch_id) <= 1
)
SELECT DISTINCT batch_id, trip_id, route_num AS route_id, label AS service_key, direction
FROM routed
QUALIFY routed.service_key = max(routed.service_key) OVER (PARTITION BY batch_id)
