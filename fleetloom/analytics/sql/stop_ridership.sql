SELECT route_id, stop_id, count(*) AS calls, count(DISTINCT trip_id) AS trips,
       sum(greatest(boardings, 0))::BIGINT AS boardings,
       sum(greatest(alightings, 0))::BIGINT AS alightings
FROM reported_calls
GROUP BY ALL
