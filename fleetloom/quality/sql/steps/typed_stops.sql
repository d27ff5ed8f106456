SELECT * EXCLUDE (whole)
       REPLACE (whole[1] AS trip_id, whole[2] AS route_num, try_cast(whole[3] AS INT) AS direction)
FROM (
  SELECT *,
         [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(text AS DOUBLE) % 1 = 0 THEN try_cast(trim(text) AS BIGINT) END
          FOR text IN [trip_id, route_num, direction]] AS whole
  FROM raw_stops)
