-- The messages that are records, once each, batched by the start of their burst.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, batch_start AS batch_id,
       CASE WHEN reason IS NULL THEN payload END AS doc
FROM judged_deliveries
JOIN (SELECT topic, msg_partition, msg_offset,
             min(msg_time) OVER (PARTITION BY topic, batch_no) AS batch_start
      FROM deliveries_by_burst) USING (topic, msg_partition, msg_offset)
WHERE reason IS NULL
