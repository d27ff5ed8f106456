WITH gaps AS (
  SELECT *, epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER timeline AS silence
  FROM topic_messages
  WINDOW timeline AS (PARTITION BY topic ORDER BY msg_time)
)
SELECT *, (sum(if(silence <= 10000000, 0, 1)) OVER timeline)::BIGINT AS batch_no
FROM gaps
WINDOW timeline AS (PARTITION BY topic ORDER BY msg_time)
