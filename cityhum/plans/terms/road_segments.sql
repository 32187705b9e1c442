-- The segments of all lines.
SELECT road_id, vertex_no, v.x AS x0, v.y AS y0, next_x - v.x AS dx, next_y - v.y AS dy
FROM lines JOIN vertices AS v USING (source, row_no)
WHERE next_x IS NOT NULL
