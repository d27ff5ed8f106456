-- raw_readings := decoded_readings
-- raw_stops := stops_on_pages
SELECT day AS batch_id,
       (SELECT count(*) FROM raw_readings WHERE batch_id = day) AS raw_breadcrumbs,
       (SELECT count(*) FROM raw_stops WHERE batch_id = day) AS raw_stops,
       (SELECT count(*) FROM new_breadcrumbs WHERE batch_id = day) AS breadcrumb_rows,
       (SELECT count(*) FROM new_trips WHERE batch_id = day) AS trip_rows,
       (SELECT count(*) FROM loaded_stops WHERE batch_id = day) AS stop_rows,
       (SELECT count(*) FROM new_trips AS trip JOIN loaded_stops USING (trip_id)
        WHERE trip.batch_id = day) AS fixed_trip_rows
FROM (SELECT batch_id AS day FROM feed_responses UNION SELECT batch_id FROM stop_pages)
