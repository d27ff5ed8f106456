-- reading_documents := feed_elements
SELECT response_id, record_no, '2023-12-01' AS msg_key, * EXCLUDE (response_id, record_no, batch_id)
FROM decoded_readings
