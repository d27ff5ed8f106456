SELECT DISTINCT topic, msg_partition, msg_offset, batch_no,
       min(msg_time) OVER (PARTITION BY topic, batch_no) AS batch_start
FROM deliveries_by_burst
