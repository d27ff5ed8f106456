SELECT trip_id, route_id, service_key, direction,
       CASE WHEN id IS NOT NULL THEN 'kept'
            WHEN count(id) OVER same_key > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (FROM stored_stops UNION ALL BY NAME FROM new_stops)
WINDOW same_key AS (PARTITION BY trip_id)
QUALIFY trip_id IS NULL
     OR row_number() OVER (same_key ORDER BY batch_id DESC NULLS LAST, seq DESC, id DESC) = 1
