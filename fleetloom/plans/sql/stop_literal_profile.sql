SELECT * FROM literally_loaded_stops
