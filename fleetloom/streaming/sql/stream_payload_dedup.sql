SELECT DISTINCT topic, decode(msg_key) AS batch_id, sha256(msg_value) AS value_sha256,
       octet_length(msg_value)::INT AS value_bytes
FROM topic_messages
WHERE msg_value IS NOT NULL
