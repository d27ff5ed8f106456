SELECT batch_id, source_id, max(response_id) AS response_id,
       arg_max(len(elements), response_id) AS elements, count(*) - 1 AS replaced
FROM usable_responses
GROUP BY batch_id, source_id
