WITH cells AS (
  SELECT raw.batch_id, field, text, list_contains(junk_fields, field) AS is_junk,
         coalesce(lower(trim(text, ' ')), '') IN ('', 'nan') AS is_missing,
         CASE WHEN field NOT IN ('opd_date', 'radio_quality', 'gps_hdop', 'schedule_deviation')
               AND NOT is_junk AND NOT is_missing THEN try_cast(text AS DOUBLE) END AS number
  FROM (FROM breadcrumb_records
        UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (seq, batch_id))))) AS raw
  JOIN typed_readings USING (seq)
)
SELECT batch_id, field, count(*) AS records, count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (is_junk) AS junk, min(number) AS min_value, max(number) AS max_value,
       max(length(text))::INT AS max_length
FROM cells
GROUP BY batch_id, field
