WITH departures AS (
  SELECT DISTINCT ON (trip_id, stop_event_id) *
  FROM clean_readings
  WHERE trip_id IS NOT NULL AND stop_event_id IS NOT NULL
  ORDER BY act_time DESC, seq DESC
)
SELECT trip_id, stop_event_id, (row_number() OVER trip)::INT AS segment_no, act_time AS depart_s,
       act_time - lag(act_time) OVER trip AS travel_s, meters - lag(meters) OVER trip AS distance_m
FROM departures
WINDOW trip AS (PARTITION BY trip_id ORDER BY act_time, stop_event_id)
