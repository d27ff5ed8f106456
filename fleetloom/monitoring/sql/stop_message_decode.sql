SELECT * EXCLUDE (msg_time) FROM decoded_stops
