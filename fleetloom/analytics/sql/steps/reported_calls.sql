-- The rows with a physical stop in each trip's latest report.
WITH latest AS (
  SELECT trip_id, grid[2][4] AS route, grid[2:] AS data_rows
  FROM page_trips
  WHERE trip_id IS NOT NULL AND len(grid) > 1
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY page_id DESC, trip_no DESC) = 1
), numbers AS (
  SELECT trip_id, row_no,
         [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(text AS DOUBLE) % 1 = 0 THEN try_cast(trim(text) AS BIGINT) END
          FOR text IN [route, cells[8], cells[7], cells[9], cells[10]]] AS whole
  FROM (SELECT *, generate_subscripts(data_rows, 1)::INT AS row_no, unnest(data_rows) AS cells
        FROM latest)
)
SELECT trip_id, row_no, whole[1] AS route_id, whole[2] AS stop_id,
       try_cast(whole[3] AS INT) AS arrival_s, try_cast(whole[4] AS INT) AS boardings,
       try_cast(whole[5] AS INT) AS alightings
FROM numbers
WHERE stop_id IS NOT NULL
