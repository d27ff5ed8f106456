WITH spans AS (
  SELECT vehicle_id, service_date, trip_id, max(meters) - min(meters) AS span
  FROM clean_readings
  WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL AND trip_id IS NOT NULL
  GROUP BY ALL
)
SELECT vehicle_id, service_date, count(*) AS trips, sum(span)::BIGINT AS distance_m,
       sum(span) > 300000 AS over_limit
FROM spans
GROUP BY ALL
