SELECT trip_id, min(tstamp) AS start_time, max(tstamp) AS end_time,
       timezone('America/Los_Angeles', start_time)::DATE AS local_date
FROM stored_breadcrumbs
WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL
GROUP BY trip_id
