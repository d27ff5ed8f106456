SELECT trip_id, route_id, vehicle_id, service_key, direction,
       CASE WHEN id IS NOT NULL THEN 'kept'
            WHEN keyed AND count(id) OVER same_key > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, trip_id IS NOT NULL AND route_id IS NOT NULL AS keyed
      FROM (FROM stored_trips UNION ALL BY NAME FROM new_trips))
WINDOW same_key AS (PARTITION BY trip_id, route_id)
QUALIFY NOT keyed
     OR row_number() OVER (same_key ORDER BY batch_id DESC NULLS LAST, seq DESC, id DESC) = 1
