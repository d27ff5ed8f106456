SELECT page_id, len(ids)::INT AS headings, len(grids)::INT AS table_count,
       list_count(ids)::INT AS trip_ids,
       len([grid FOR grid IN grids IF len(grid[2]) >= 6])::INT AS readable_tables,
       len(ids) <> len(grids) AS mismatch
FROM page_outlines
