-- raw_readings := decoded_readings
-- reading_documents := documents_on_topic
-- raw_stops := decoded_stops
-- record_messages := records_by_burst
SELECT * RENAME (batch_id AS batch_start) FROM loaded_tables
