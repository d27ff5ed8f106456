SELECT *, floor(latitude * 1000)::INT AS cell_y, floor(longitude * 1000)::INT AS cell_x
FROM track_points
WHERE located AND plausible
