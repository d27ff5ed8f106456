WITH runs AS (
  SELECT * FROM timed_trips JOIN latest_stops USING (trip_id) WHERE route_id IS NOT NULL
), counted AS (
  SELECT *, (SELECT count(*) FROM runs AS other
             WHERE other.route_id = runs.route_id
               AND runs.start_time BETWEEN other.start_time AND other.end_time) AS under_way
  FROM runs
)
SELECT route_id, local_date, count(*) AS trips, max(under_way) AS peak_trips,
       first(start_time ORDER BY under_way DESC, start_time) AS peak_time
FROM counted
GROUP BY ALL
