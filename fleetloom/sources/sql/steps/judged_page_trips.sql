SELECT page_id, trip_no, batch_id, trip_id,
       try_cast(grid[2][4] AS BIGINT) AS route_num, try_cast(grid[2][5] AS INT) AS direction,
       coalesce(nullif(grid[2][6], ''), 'nan') AS service_key,
       CASE WHEN trip_id IS NULL THEN 'no_trip_id'
            WHEN len(grid) < 2 THEN 'no_data_row'
            WHEN len(grid[2]) < 6 THEN 'short_row'
            WHEN NOT regexp_full_match(grid[2][4], if(route_num IS NULL, '\s*', '\s*[+-]?\d+\s*'))
              THEN 'bad_route'
            WHEN NOT regexp_full_match(grid[2][5], if(direction IS NULL, '\s*', '\s*[+-]?\d+\s*'))
              THEN 'bad_direction'
       END AS fault
FROM page_trips
