SELECT page_id, trip_no, generate_subscripts(grid[2:], 1)::INT AS row_no, trip_id,
       unnest(grid[2:]) AS cells
FROM page_trips
