-- screened_readings := screened_under_both_limits
WITH days AS (
  SELECT DISTINCT batch_id AS day, batch_id > max(batch_id) OVER () - 7 AS reprocessed
  FROM breadcrumb_records
), loaded AS (
  SELECT batch_id.day AS day, batch_id.mph AS mph FROM new_breadcrumbs
)
SELECT day AS batch_id, reprocessed, count(*) FILTER (mph = 80) AS rows_before,
       count(*) FILTER (mph = if(reprocessed, 65, 80)) AS rows_after
FROM days LEFT JOIN loaded USING (day)
GROUP BY day, reprocessed
