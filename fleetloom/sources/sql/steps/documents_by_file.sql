-- The fetched readings, batched by response.
SELECT response_id AS batch_id, record_no AS seq, doc
FROM feed_elements
WHERE json_type(doc) = 'OBJECT'
