WITH runs AS (
  SELECT *, msg_offset - dense_rank() OVER log AS run
  FROM topic_messages
  WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(run) - min(run) AS missing_offsets, count(DISTINCT run) - 1 AS holes
FROM runs
GROUP BY topic, msg_partition
