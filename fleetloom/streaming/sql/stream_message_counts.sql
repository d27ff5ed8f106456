SELECT topic, batch_id, count(*) AS consumed, count(*) - count(reason) AS accepted,
       count(reason) AS rejected, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       max(msg_time) AS last_time
FROM judged_deliveries
GROUP BY topic, batch_id
