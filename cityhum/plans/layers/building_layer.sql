-- Every readable building with its WGS84 extent and drawn elevation.
SELECT row_no, pk, height, pop, geom_type, n_rings, n_vertices, min_lon, min_lat, max_lon, max_lat,
       greatest(2, 0.3 * coalesce(height, 10)) AS elevation
FROM building_rows
WHERE geom_type IS NOT NULL
