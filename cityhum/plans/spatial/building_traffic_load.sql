-- The hourly traffic on the lines that pass each footprint.
SELECT pk, date_trunc('hour', begin_at) AS hour_start, count(DISTINCT road_id)::INT AS n_roads,
       coalesce(sum(flow), 0) AS vehicles,
       if(vehicles > 0, coalesce(sum(flow) FILTER (vclass IN ('truck', 'bus')), 0) / vehicles, NULL) AS heavy_share,
       flow_weighted(speed) AS speed
FROM passing_roads JOIN regular_rows USING (road_id)
GROUP BY pk, hour_start
