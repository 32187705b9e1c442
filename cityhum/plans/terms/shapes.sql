-- Every readable geometry in brief. `lon` and `lat` are its first vertex, `x` and `y` its centre.
SELECT source, row_no, geom_type, count(vertex_no)::INT AS n_vertices,
       (count(DISTINCT [member_no, ring_no]) FILTER (vertex_no >= 0 AND geom_type LIKE '%Polygon'))::INT AS n_rings,
       arg_min(lon, vertex_no) AS lon, arg_min(lat, vertex_no) AS lat,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y,
       (min(x) + max(x)) / 2 AS x, (min(y) + max(y)) / 2 AS y,
       arg_min([x, y], vertex_no) AS tail, arg_max([x, y], vertex_no) AS head, list([x, y] ORDER BY vertex_no) AS path,
       sum(sqrt((next_x - x) ** 2 + (next_y - y) ** 2)) AS length_m
FROM readable_geometry LEFT JOIN vertices USING (source, row_no)
GROUP BY source, row_no, geom_type
