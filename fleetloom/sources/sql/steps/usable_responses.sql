SELECT response_id, batch_id, source_id, json_extract(try_cast(body AS JSON), '$[*]') AS elements
FROM feed_responses
WHERE status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
