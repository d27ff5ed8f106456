SELECT *,
       CASE WHEN len(junk_fields) > 0 THEN 'junk'
            WHEN speed IS NULL OR speed >= 80 THEN 'speed_limit'
       END AS rule
FROM typed_readings
