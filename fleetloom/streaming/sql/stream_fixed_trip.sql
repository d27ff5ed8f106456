-- raw_readings := decoded_readings
-- reading_documents := documents_on_topic
-- raw_stops := decoded_stops
SELECT DISTINCT trip_id, route_num AS route_id, vehicle_id, label AS service_key, stop.direction
FROM typed_readings JOIN screened_stops AS stop USING (trip_id)
WHERE vehicle_id IS NOT NULL AND rule IS NULL
