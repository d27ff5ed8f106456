SELECT response_id, batch_id, (generate_subscripts(elements, 1) - 1)::INT AS record_no,
       unnest(elements) AS doc
FROM usable_responses
