SELECT * EXCLUDE (seq) FROM new_trips
