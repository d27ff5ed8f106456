-- The rules that need only the record itself.
SELECT *,
       CASE service_key WHEN 'W' THEN 'Weekday' WHEN 'S' THEN 'Saturday' ELSE 'Sunday' END AS label,
       CASE WHEN coalesce(service_key, '') IN ('', 'nan') THEN 'no_service_key'
            WHEN direction IS NULL OR direction NOT IN (0, 1) THEN 'direction'
            WHEN service_key NOT IN ('W', 'S', 'U') THEN 'unknown_service_key'
            WHEN trip_id IS NULL THEN 'no_trip'
       END AS rule
FROM typed_stops
