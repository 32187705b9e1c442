-- Counts, sizes and extent of the stored geometry.
SELECT source AS table_name, epsg,
       CASE WHEN digits IS NULL THEN 'absent' WHEN geom_type IS NULL THEN 'unreadable'
            WHEN n_vertices = 0 THEN 'empty' ELSE 'ok' END AS status,
       geom_type, count(*) AS row_count, coalesce(sum(n_vertices), 0)::BIGINT AS n_vertices,
       coalesce(max(n_vertices), 0) AS max_vertices,
       min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM stored_geometry LEFT JOIN shapes USING (source, row_no)
GROUP BY ALL
