-- Road length and vehicle distance per 250 m cell. Each piece between two cuts belongs to the cell of its middle.
WITH cuts AS (
    SELECT *, unnest([0, 1]
        || [(k * 250 - x0) / dx FOR k IN range(floor(least(x0, x0 + dx) / 250)::INT + 1,
             ceil(greatest(x0, x0 + dx) / 250)::INT)]
        || [(k * 250 - y0) / dy FOR k IN range(floor(least(y0, y0 + dy) / 250)::INT + 1,
             ceil(greatest(y0, y0 + dy) / 250)::INT)]) AS t
    FROM road_segments
), pieces AS (
    SELECT *, lead(t) OVER (PARTITION BY road_id, vertex_no ORDER BY t) AS u,
           (u - t) * sqrt(dx * dx + dy * dy) AS metres FROM cuts
)
SELECT floor((x0 + dx * (t + u) / 2) / 250)::BIGINT AS cell_x, floor((y0 + dy * (t + u) / 2) / 250)::BIGINT AS cell_y,
       sum(metres) AS road_m, coalesce(sum(metres / 1000 * vehicles), 0) AS vehicle_km
FROM pieces LEFT JOIN (SELECT road_id, sum(vehicles) AS vehicles FROM totals GROUP BY road_id) USING (road_id)
GROUP BY ALL
HAVING road_m > 0.005
