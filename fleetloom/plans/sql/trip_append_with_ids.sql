SELECT (SELECT coalesce(max(id), 0) FROM stored_trips)
         + row_number() OVER (ORDER BY batch_id, seq) AS id,
       * EXCLUDE (seq)
FROM new_trips
UNION ALL BY NAME
SELECT * FROM stored_trips
