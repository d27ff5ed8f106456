SELECT fetched.source_id, count(*) AS fetches,
       count(*) FILTER (status IS DISTINCT FROM 200) AS bad_status,
       count(*) FILTER (status = 200 AND usable.elements IS NULL) AS not_an_array,
       coalesce(sum(len(usable.elements)), 0)::BIGINT AS elements,
       count(DISTINCT fetched.batch_id) - count(DISTINCT usable.batch_id) AS lost_days,
       max(usable.batch_id) AS last_usable_day
FROM feed_responses AS fetched LEFT JOIN usable_responses AS usable USING (response_id)
GROUP BY fetched.source_id
