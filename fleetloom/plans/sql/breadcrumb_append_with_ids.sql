SELECT (SELECT coalesce(max(id), 0) FROM stored_breadcrumbs)
         + row_number() OVER (ORDER BY batch_id, seq) AS id,
       * EXCLUDE (seq)
FROM new_breadcrumbs
UNION ALL BY NAME
SELECT * FROM stored_breadcrumbs
