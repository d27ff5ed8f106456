SELECT trip_id, count(*) AS est_records, (sum(count(*)) OVER ())::BIGINT AS total
FROM typed_readings
WHERE trip_id IS NOT NULL
GROUP BY trip_id
QUALIFY est_records >= 0.004 * total
