WITH RECURSIVE numbered AS (
  SELECT trip_id, route_id, stop_id, greatest(boardings, 0) AS ons, greatest(alightings, 0) AS offs,
         row_number() OVER (PARTITION BY trip_id ORDER BY row_no) AS place
  FROM reported_calls
), ride AS (
  SELECT trip_id, route_id, stop_id, place, ons::BIGINT AS aboard, offs::BIGINT AS excess
  FROM numbered WHERE place = 1
  UNION ALL
  SELECT n.trip_id, n.route_id, n.stop_id, n.place, greatest(aboard - offs, 0) + ons,
         greatest(offs - aboard, 0)
  FROM ride JOIN numbered AS n ON n.trip_id = ride.trip_id AND n.place = ride.place + 1
)
SELECT trip_id, route_id, count(*) AS calls, max(aboard) AS peak_load,
       first(stop_id ORDER BY aboard DESC, place) AS peak_stop_id, avg(aboard) AS mean_load,
       last(aboard ORDER BY place) AS final_load, sum(excess)::BIGINT AS excess_alightings
FROM ride
GROUP BY ALL
