SELECT page_id, (generate_subscripts(ids, 1) - 1)::INT AS trip_no, batch_id,
       unnest(ids) AS trip_id, unnest(grids) AS grid
FROM page_outlines
WHERE len(ids) = len(grids)
