WITH numbers AS (
  SELECT *,
         [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE)) THEN trim(text) END
          FOR text IN [event_no_trip, event_no_stop, vehicle_id, meters, act_time, direction,
                       gps_satellites, if(velocity = '', '0', velocity), gps_latitude,
                       gps_longitude, gps_hdop, schedule_deviation]] AS number,
         [if(text::DOUBLE % 1 = 0, try_cast(text AS BIGINT), NULL) FOR text IN number] AS whole,
         [coalesce(lower(trim(text, ' ')), '') NOT IN ('', 'nan')
          FOR text IN [event_no_trip, event_no_stop, vehicle_id, meters, act_time, direction,
                       gps_satellites, velocity, gps_latitude, gps_longitude, opd_date]] AS given
  FROM raw_readings
), typed AS (
  SELECT seq, batch_id, given, radio_quality, gps_hdop, schedule_deviation,
         whole[1] AS trip_id, whole[2] AS stop_event_id, whole[3] AS vehicle_id, whole[4] AS meters,
         try_cast(whole[5] AS INT) AS act_time, try_cast(whole[6] AS INT) AS direction,
         try_cast(whole[7] AS INT) AS satellites, number[8]::DOUBLE * 2.236936::DOUBLE AS speed,
         number[9]::DOUBLE AS latitude, number[10]::DOUBLE AS longitude,
         number[11]::DOUBLE AS hdop, number[12]::DOUBLE AS deviation,
         CASE WHEN regexp_full_match(opd_date, ' *\d\d?-[A-Za-z]{3}-\d\d *')
           THEN try_strptime(regexp_replace(trim(opd_date), '(\d\d)$', '20\1'), '%d-%b-%Y')::DATE
         END AS service_date
  FROM numbers
)
SELECT * EXCLUDE (given),
       to_timestamp(epoch(timezone('America/Los_Angeles', service_date::TIMESTAMP)) + act_time)
         AS tstamp,
       CASE isodow(timezone('America/Los_Angeles', tstamp))
         WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' ELSE 'Weekday' END AS day_class,
       [name FOR name IN [
          if(given[5] AND act_time IS NULL, 'act_time', NULL),
          if(given[6] AND direction IS NULL, 'direction', NULL),
          if(given[2] AND stop_event_id IS NULL, 'event_no_stop', NULL),
          if(given[1] AND trip_id IS NULL, 'event_no_trip', NULL),
          if(given[9] AND latitude IS NULL, 'gps_latitude', NULL),
          if(given[10] AND longitude IS NULL, 'gps_longitude', NULL),
          if(given[7] AND satellites IS NULL, 'gps_satellites', NULL),
          if(given[4] AND meters IS NULL, 'meters', NULL),
          if(given[11] AND service_date IS NULL, 'opd_date', NULL),
          if(given[3] AND vehicle_id IS NULL, 'vehicle_id', NULL),
          if(given[8] AND speed IS NULL, 'velocity', NULL)
        ] IF name IS NOT NULL] AS junk_fields
FROM typed
