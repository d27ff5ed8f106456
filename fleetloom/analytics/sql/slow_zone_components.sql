WITH RECURSIVE slow AS (
  SELECT cell_y AS y, cell_x AS x, count(*) AS points
  FROM speeds_in_cells
  GROUP BY ALL
  HAVING count(*) >= 5 AND avg(speed) < 12
), reach AS (
  SELECT y AS cell_y, x AS cell_x, * FROM slow
  UNION
  SELECT cell_y, cell_x, slow.*
  FROM reach JOIN slow ON abs(reach.y - slow.y) <= 1 AND abs(reach.x - slow.x) <= 1
)
SELECT cell_y, cell_x, min(y) AS zone_y, first(x ORDER BY y, x) AS zone_x, count(*) AS zone_cells,
       sum(points)::BIGINT AS zone_points
FROM reach
GROUP BY ALL
