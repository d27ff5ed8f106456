WITH judged AS (
  SELECT seq,
         CASE WHEN batch_id > min(batch_id) OVER (PARTITION BY content) THEN 'before'
              WHEN seq > min(seq) OVER (PARTITION BY content, batch_id) THEN 'repeated'
              ELSE 'new' END AS kind
  FROM (SELECT seq, batch_id, [*COLUMNS(* EXCLUDE (seq, batch_id))] AS content
        FROM breadcrumb_records)
)
SELECT batch_id, service_date, (batch_id - service_date)::INT AS lag_days, count(*) AS records,
       count(*) FILTER (kind = 'before') AS sent_before,
       count(*) FILTER (kind = 'repeated') AS repeated_in_batch,
       count(*) FILTER (kind = 'new') AS new_records
FROM judged JOIN typed_readings USING (seq)
GROUP BY batch_id, service_date
