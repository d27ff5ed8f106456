-- raw_readings := decoded_readings
-- reading_documents := documents_on_topic
SELECT * EXCLUDE (seq) FROM new_breadcrumbs
