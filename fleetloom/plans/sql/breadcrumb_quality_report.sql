WITH placed AS (
  SELECT batch_id,
         ['junk', 'no_position', 'speed_heading', 'speed_limit', 'repeat', 'odometer',
          'heading_range', 'clock_time'] AS rules,
         coalesce(list_position(rules, rule), 99) AS stopped_at
  FROM judged_readings
)
SELECT batch_id, rule, count(*) FILTER (stopped_at >= step) AS checked,
       count(*) FILTER (stopped_at = step) AS failed
FROM (SELECT *, unnest(rules) AS rule, generate_subscripts(rules, 1) AS step FROM placed)
GROUP BY ALL
UNION ALL
SELECT batch_id, unnest(['few_satellites', 'too_far', 'many_vehicles']), count(trip_id),
       unnest([count(*) FILTER (few_satellites), count(*) FILTER (too_far),
               count(*) FILTER (many_vehicles)])
FROM (SELECT DISTINCT batch_id FROM breadcrumb_records) LEFT JOIN audited_trips USING (batch_id)
GROUP BY batch_id
