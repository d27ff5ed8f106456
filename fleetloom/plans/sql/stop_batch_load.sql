SELECT * FROM loaded_stops
