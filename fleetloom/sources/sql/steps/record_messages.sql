-- The messages that are records, once each.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, batch_id,
       CASE WHEN reason IS NULL THEN payload END AS doc
FROM judged_deliveries
WHERE reason IS NULL
