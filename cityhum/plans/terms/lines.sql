-- The current roads with non-empty line geometry.
SELECT * FROM current_roads WHERE geom_type LIKE '%LineString' AND n_vertices > 0
