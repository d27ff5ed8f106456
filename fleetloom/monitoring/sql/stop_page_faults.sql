SELECT page_id, trip_no, trip_id, fault FROM judged_page_trips WHERE fault IS NOT NULL
UNION ALL
SELECT page_id, NULL, NULL, if(ids IS NULL, 'failed_fetch', 'count_mismatch')
FROM stop_pages LEFT JOIN page_outlines USING (page_id)
WHERE ids IS NULL OR len(ids) <> len(grids)
