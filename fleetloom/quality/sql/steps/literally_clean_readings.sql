WITH remaining AS (
  SELECT * FROM sequenced_readings WHERE rule IS NULL
), headed AS (
  SELECT * FROM remaining
  WHERE direction BETWEEN 1 AND 359
     OR batch_id NOT IN (SELECT batch_id FROM remaining WHERE direction < 0 OR direction > 359)
)
SELECT *
FROM headed
WHERE act_time >= 0
   OR batch_id IN (SELECT batch_id FROM headed GROUP BY batch_id HAVING bool_and(act_time >= 0))
