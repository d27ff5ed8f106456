SELECT topic, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS deliveries
FROM deliveries_by_burst
GROUP BY topic, batch_no
