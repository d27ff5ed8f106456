-- Every delivery with its key and value as text, and the reason if it is not a record.
SELECT *,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN payload IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
       END AS reason
FROM (SELECT *, decode(msg_key) AS batch_id, try(decode(msg_value)) AS payload FROM topic_messages)
