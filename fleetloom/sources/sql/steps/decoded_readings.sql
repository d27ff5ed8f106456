SELECT * EXCLUDE (doc),
       doc ->> 'EVENT_NO_TRIP' AS event_no_trip, doc ->> 'EVENT_NO_STOP' AS event_no_stop,
       doc ->> 'OPD_DATE' AS opd_date, doc ->> 'VEHICLE_ID' AS vehicle_id,
       doc ->> 'METERS' AS meters, doc ->> 'ACT_TIME' AS act_time,
       doc ->> 'VELOCITY' AS velocity, doc ->> 'DIRECTION' AS direction,
       doc ->> 'RADIO_QUALITY' AS radio_quality, doc ->> 'GPS_LONGITUDE' AS gps_longitude,
       doc ->> 'GPS_LATITUDE' AS gps_latitude, doc ->> 'GPS_SATELLITES' AS gps_satellites,
       doc ->> 'GPS_HDOP' AS gps_hdop, doc ->> 'SCHEDULE_DEVIATION' AS schedule_deviation
FROM reading_documents
