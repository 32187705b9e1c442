-- The traffic that passed during each loud reading, as if all rows had arrived at once.
SELECT pk, reading.begin_at, reading.end_at, laeq, count(traffic.road_id) AS n_rows, coalesce(sum(flow), 0) AS vehicles,
       coalesce(sum(flow) FILTER (vclass IN ('truck', 'bus')), 0) AS heavy_vehicles
FROM usable_readings AS reading
LEFT JOIN passing_roads AS near USING (pk)
LEFT JOIN regular_rows AS traffic
       ON traffic.road_id = near.road_id AND traffic.begin_at < reading.end_at AND reading.begin_at < traffic.end_at
WHERE laeq >= 70
GROUP BY ALL
