SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY trip_no) - 1)::INT AS record_no,
       'stop_event' AS topic, '2023-12-01' AS msg_key,
       to_json(struct_pack(trip_id, route_num, direction, service_key))::VARCHAR AS msg_value,
       trip_id, route_num, direction, service_key
FROM judged_page_trips
WHERE fault IS NULL
