-- The rows of the traffic layer that touch the first eight hours of 14 May, with the speed of buses and its range.
-- The flow of a class that is itself called bus_s would take that name.
WITH clash AS (
    SELECT bool_or(end_at - begin_at IS NOT NULL) AS is_dated FROM all_traffic_rows WHERE vclass = 'bus_s'
), shown AS (
    SELECT road_id, begin_at, end_at, coalesce(sum(flow), 0) AS vehicles,
           CASE WHEN (FROM clash) IS NULL
                THEN coalesce(sum(speed * flow) FILTER (vclass = 'bus'), 0) / nullif(sum(flow) FILTER (vclass = 'bus'), 0)
                WHEN (FROM clash) AND count(vclass) > 0
                THEN coalesce(sum(flow) FILTER (vclass = 'bus_s'), 0) END AS var_value
    FROM all_traffic_rows
    WHERE end_at >= '2026-05-14 00:00:00' AND begin_at <= '2026-05-14 08:00:00'
    GROUP BY road_id, begin_at, end_at
), names AS (
    SELECT unnest([vclass, vclass || '_s']) FROM all_traffic_rows WHERE vclass IS NOT NULL
    UNION SELECT unnest(['id', 'begin', 'end', 'vehicles', 'speed', 'speedRelative'])
)
SELECT road_id, strftime(begin_at, '%xT%X') AS begin_iso, strftime(end_at, '%xT%X') AS end_iso, vehicles, var_value,
       geom_type, coalesce(n_vertices, 0) AS n_vertices, (SELECT count(*)::INT FROM names) AS n_properties, lon, lat,
       min(var_value) OVER () AS min_value, max(var_value) OVER () AS max_value
FROM shown LEFT JOIN road_rows USING (road_id)
