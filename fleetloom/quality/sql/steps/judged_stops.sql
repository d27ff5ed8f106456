-- Every record with the first rule that it fails, or null.
WITH routed AS (
  SELECT * REPLACE (
    coalesce(rule, if(count(DISTINCT route_num) OVER trip > 1, 'route_conflict', NULL)) AS rule)
  FROM screened_stops
  WINDOW trip AS (PARTITION BY batch_id, rule, trip_id)
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY batch_id, rule, service_key) AS votes FROM routed
)
SELECT * REPLACE (
  coalesce(rule, if(service_key <> first(service_key) OVER batch, 'minority_service_key', NULL))
    AS rule)
FROM counted
WINDOW batch AS (PARTITION BY batch_id, rule ORDER BY votes DESC, service_key DESC)
