-- raw_readings := decoded_readings
-- reading_documents := documents_by_file
SELECT response_id,
       (SELECT count(*) FROM raw_readings WHERE batch_id = response_id) AS records,
       (SELECT count(*) FROM clean_readings WHERE batch_id = response_id) AS clean_records,
       (SELECT count(*) FROM new_breadcrumbs WHERE batch_id = response_id) AS breadcrumb_rows,
       (SELECT count(*) FROM new_trips WHERE batch_id = response_id) AS trip_rows
FROM usable_responses
