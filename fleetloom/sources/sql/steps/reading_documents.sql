-- The fetched readings, batched by day.
SELECT *, (response_id, record_no) AS seq FROM feed_elements WHERE json_type(doc) = 'OBJECT'
