-- Hourly traffic per web map tile.
SELECT zoom::INT AS zoom, floor(2 ** zoom * (centre.lon + 180) / 360)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(centre.lat))) / pi()) / 2)::INT AS tile_y,
       date_trunc('hour', begin_at) AS hour_start,
       count(DISTINCT road_id) AS n_roads, sum(vehicles) AS vehicles, vehicle_weighted(speed) AS speed
FROM regular_totals JOIN lines USING (road_id)
JOIN points AS centre USING (source, row_no), range(12, 17) AS zooms(zoom)
WHERE vertex_no = -1
GROUP BY ALL
