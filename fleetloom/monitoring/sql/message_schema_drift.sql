WITH members AS (
  SELECT topic, msg_time, member.key AS json_key, arg_max(member.type, member.id) AS kind
  FROM record_messages, json_each(doc) AS member
  GROUP BY topic, msg_partition, msg_offset, msg_time, member.key
)
SELECT topic, json_key, count(*) AS messages, count(*) FILTER (kind = 'NULL') AS null_values,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       CASE topic
         WHEN 'stop_event' THEN json_key IN ('trip_id', 'route_num', 'direction', 'service_key')
         WHEN 'breadcrumb_data' THEN json_key IN (
           'EVENT_NO_TRIP', 'EVENT_NO_STOP', 'OPD_DATE', 'VEHICLE_ID', 'METERS', 'ACT_TIME',
           'VELOCITY', 'DIRECTION', 'RADIO_QUALITY', 'GPS_LONGITUDE', 'GPS_LATITUDE',
           'GPS_SATELLITES', 'GPS_HDOP', 'SCHEDULE_DEVIATION')
         ELSE false
       END AS expected
FROM members
GROUP BY topic, json_key
