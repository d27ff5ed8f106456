SELECT DISTINCT topic, msg_partition, msg_offset, reason,
       coalesce(octet_length(msg_value), 0)::INT AS value_bytes
FROM judged_deliveries
WHERE reason IS NOT NULL
