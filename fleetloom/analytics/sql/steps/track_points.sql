SELECT DISTINCT ON (trip_id, tstamp) *, epoch_us(tstamp) AS micros,
       timezone('America/Los_Angeles', tstamp) AS local_time,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
         AS located,
       speed >= 0 AND speed < 80 AS plausible
FROM stored_breadcrumbs
WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL
ORDER BY id DESC
