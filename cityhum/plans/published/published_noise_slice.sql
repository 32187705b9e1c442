-- The current readings that touch the default window, with the size of their footprints and the range of their level.
SELECT pk::VARCHAR AS pk, begin_at, end_at, coalesce(n_vertices, 0) AS n_vertices,
       min(laeq) OVER () AS min_value, max(laeq) OVER () AS max_value
FROM current_readings LEFT JOIN current_buildings USING (pk)
WHERE end_at >= '2026-05-12 08:00:00' AND begin_at <= '2026-05-12 09:00:00'
