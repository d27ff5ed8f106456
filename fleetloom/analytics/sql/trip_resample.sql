WITH inner_ticks AS (
  SELECT *, unnest(range((from_micros // 15000000 - 1) * 15000000, micros, 15000000)) AS tick
  FROM track_legs
  WHERE gap_s <= 60
)
SELECT trip_id, tstamp AS tick, latitude, longitude, false AS interpolated
FROM track_legs
WHERE micros % 15000000 = 0
UNION ALL
SELECT trip_id, to_timestamp(tick // 1000000),
       from_latitude + (latitude - from_latitude) * share,
       from_longitude + (longitude - from_longitude) * share,
       true
FROM (SELECT *, (tick - from_micros) / (micros - from_micros) AS share FROM inner_ticks)
WHERE tick > from_micros
