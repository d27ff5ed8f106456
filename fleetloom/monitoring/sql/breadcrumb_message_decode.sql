-- reading_documents := documents_on_topic
SELECT * EXCLUDE (topic, msg_time, seq) FROM decoded_readings
