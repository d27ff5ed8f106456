-- raw_stops := decoded_stops
SELECT * FROM loaded_stops
