-- The rows of the traffic layer that touch one five-minute frame, with the all-time range of the speed.
SELECT road_id, begin_at, end_at, vehicles, geom_type, coalesce(n_vertices, 0) AS n_vertices,
       (SELECT min(speed) FROM totals) AS min_value, (SELECT max(speed) FROM totals) AS max_value
FROM totals LEFT JOIN road_rows USING (road_id)
WHERE end_at >= '2026-05-12 08:00:00' AND begin_at <= '2026-05-12 08:05:00'
