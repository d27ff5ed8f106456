WITH RECURSIVE served AS (
  SELECT DISTINCT route_id, vehicle_id
  FROM latest_vehicles JOIN latest_stops USING (trip_id)
  WHERE route_id IS NOT NULL AND vehicle_id IS NOT NULL
), linked AS (
  SELECT DISTINCT a.route_id AS member, b.route_id AS next
  FROM served AS a JOIN served AS b USING (vehicle_id)
), reach AS (
  SELECT route_id, route_id AS member FROM served
  UNION
  SELECT route_id, next FROM reach JOIN linked USING (member)
)
SELECT reach.route_id, min(member) AS group_id, count(DISTINCT member) AS group_routes,
       count(DISTINCT vehicle_id) AS group_vehicles
FROM reach JOIN served ON served.route_id = member
GROUP BY reach.route_id
