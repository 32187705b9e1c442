-- Every geometry value of every table, as hex digits.
SELECT 'roads' AS source, row_no, 3003 AS epsg, hex(geom) AS digits FROM roads
UNION ALL SELECT 'buildings', row_no, 3003, hex(geom) FROM buildings
UNION ALL SELECT 'building_updates', row_no, epsg, hex(geom) FROM building_updates
