WITH compared AS (
  SELECT batch_id, trip_id, seq, meters,
         lag(meters) OVER (PARTITION BY batch_id, trip_id ORDER BY seq) AS previous_meters
  FROM typed_readings
  WHERE trip_id IS NOT NULL AND meters IS NOT NULL
)
SELECT *, count(*) OVER trip AS falls
FROM compared
WHERE meters < previous_meters
WINDOW trip AS (PARTITION BY batch_id, trip_id)
QUALIFY seq = min(seq) OVER trip
