-- The size and WGS84 extent of the building updates in each coordinate system.
SELECT coalesce(epsg::VARCHAR, 'unknown') AS layer_name, coalesce(epsg, 3857) AS source_epsg,
       count(*) AS n_features, count(geom_type) AS n_geometries, coalesce(sum(finite(pop)), 0) AS pop,
       min(min_lon) AS min_lon, min(min_lat) AS min_lat, max(max_lon) AS max_lon, max(max_lat) AS max_lat
FROM building_updates LEFT JOIN (SELECT * FROM shapes WHERE source = 'building_updates') USING (row_no)
WHERE epsg IS NULL OR epsg IN (3003, 3857, 4326)
GROUP BY epsg
