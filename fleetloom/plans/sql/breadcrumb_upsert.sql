SELECT tstamp, latitude, longitude, direction, speed, trip_id,
       CASE WHEN id IS NOT NULL THEN 'kept'
            WHEN keyed AND count(id) OVER same_key > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, trip_id IS NOT NULL AND tstamp IS NOT NULL AS keyed
      FROM (FROM stored_breadcrumbs UNION ALL BY NAME FROM new_breadcrumbs))
WINDOW same_key AS (PARTITION BY trip_id, tstamp)
QUALIFY NOT keyed
     OR row_number() OVER (same_key ORDER BY batch_id DESC NULLS LAST, seq DESC, id DESC) = 1
