SELECT msg_partition, msg_offset, batch_id,
       doc ->> 'trip_id' AS trip_id, doc ->> 'route_num' AS route_num,
       doc ->> 'direction' AS direction, doc ->> 'service_key' AS service_key, msg_time
FROM record_messages
WHERE topic = 'stop_event'
