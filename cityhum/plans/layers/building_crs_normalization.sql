-- Every vertex of every usable building update in WGS84.
SELECT row_no, vertex_no, pk, v.epsg AS source_epsg, geom_type, lon, lat
FROM vertices AS v JOIN readable_geometry USING (source, row_no) JOIN building_updates USING (row_no)
WHERE source = 'building_updates' AND v.epsg IN (3003, 3857, 4326)
