-- The rules that need only the record itself.
SELECT *,
       CASE WHEN len(junk_fields) > 0 THEN 'junk'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
            WHEN (speed IS NULL) <> (direction IS NULL) THEN 'speed_heading'
            WHEN speed IS NULL OR speed >= 80 THEN 'speed_limit'
       END AS rule
FROM typed_readings
