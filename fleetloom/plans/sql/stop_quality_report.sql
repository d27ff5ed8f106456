WITH placed AS (
  SELECT batch_id,
         ['no_service_key', 'direction', 'unknown_service_key', 'no_trip', 'route_conflict',
          'minority_service_key'] AS rules,
         coalesce(list_position(rules, rule), 99) AS stopped_at
  FROM judged_stops
)
SELECT batch_id, rule, count(*) FILTER (stopped_at >= step) AS checked,
       count(*) FILTER (stopped_at = step) AS failed
FROM (SELECT *, unnest(rules) AS rule, generate_subscripts(rules, 1) AS step FROM placed)
GROUP BY ALL
