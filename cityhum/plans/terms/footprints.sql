-- The current buildings with non-empty polygon geometry.
SELECT * FROM current_buildings WHERE geom_type LIKE '%Polygon' AND n_vertices > 0
