SELECT page_id, trip_no, 'stop_event' AS topic, batch_id::VARCHAR AS msg_key,
       to_json(struct_pack(trip_id, route_num, direction, service_key))::VARCHAR AS msg_value,
       trip_id, route_num, direction, service_key
FROM judged_page_trips
WHERE fault IS NULL
