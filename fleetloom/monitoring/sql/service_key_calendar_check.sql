SELECT trip_id, route_id, local_date,
       if(isodow(local_date) > 5, dayname(local_date), 'Weekday') AS calendar_key,
       service_key AS reported_key
FROM timed_trips JOIN latest_stops USING (trip_id)
WHERE reported_key IS DISTINCT FROM calendar_key
