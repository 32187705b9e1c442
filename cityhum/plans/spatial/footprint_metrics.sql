-- Area, perimeter, centroid, volume and density of every footprint.
WITH edges AS (
    SELECT pk, member_no, ring_no, v.x - f.x AS x0, v.y - f.y AS y0, next_x - f.x AS x1, next_y - f.y AS y1,
           x0 * y1 - x1 * y0 AS wedge
    FROM footprints AS f JOIN vertices AS v USING (source, row_no)
), rings AS (
    SELECT pk, if(ring_no = 0, 1, -1) * sign(sum(wedge)) AS side, side * sum(wedge) / 2 AS ring_area,
           side * sum((x0 + x1) * wedge) / 6 AS moment_x, side * sum((y0 + y1) * wedge) / 6 AS moment_y
    FROM edges
    GROUP BY pk, member_no, ring_no
)
SELECT pk, sum(ring_area) AS area, length_m AS perimeter,
       if(area > 0, x + sum(moment_x) / area, NULL) AS centroid_x,
       if(area > 0, y + sum(moment_y) / area, NULL) AS centroid_y,
       if(height > 0, area * height, NULL) AS volume, if(area > 0, pop / area, NULL) AS pop_density
FROM footprints JOIN rings USING (pk)
GROUP BY pk, length_m, x, y, height, pop
