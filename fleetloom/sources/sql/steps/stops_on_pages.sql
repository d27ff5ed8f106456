SELECT batch_id, trip_id::VARCHAR AS trip_id, route_num::VARCHAR AS route_num,
       direction::VARCHAR AS direction, service_key
FROM judged_page_trips
WHERE fault IS NULL
