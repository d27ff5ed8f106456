WITH calendar AS (
  SELECT unnest(generate_series(min(batch_id), max(batch_id), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT batch_id FROM breadcrumb_records UNION SELECT batch_id FROM stop_records)
), counts AS (
  SELECT day AS batch_id,
         (SELECT count(*) FROM breadcrumb_records WHERE batch_id = day) AS breadcrumbs,
         (SELECT count(*) FROM stop_records WHERE batch_id = day) AS stops
  FROM calendar
)
SELECT *, breadcrumbs = 0 OR stops = 0 AS feed_missing,
       breadcrumbs / nullif(lag(breadcrumbs, 7) OVER (ORDER BY batch_id), 0) AS breadcrumb_ratio,
       stops / nullif(lag(stops, 7) OVER (ORDER BY batch_id), 0) AS stop_ratio
FROM counts
