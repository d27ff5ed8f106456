-- Every reading twice, in separate batches for the old and the new speed limit.
SELECT * EXCLUDE (mph) REPLACE ({'day': batch_id, 'mph': mph} AS batch_id),
       if(len(junk_fields) = 0 AND latitude + longitude + direction IS NOT NULL AND speed < mph,
          NULL, 'screened') AS rule
FROM (SELECT *, unnest([80, 65]) AS mph FROM typed_readings)
