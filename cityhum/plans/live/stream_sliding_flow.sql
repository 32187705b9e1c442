-- Each road's fifteen-minute windows, as if all rows had arrived at once.
SELECT road_id, begin_at - to_minutes(minutes) AS window_start, count(*) AS n_rows,
       coalesce(sum(flow), 0) AS vehicles, flow_weighted(speed) AS speed
FROM regular_rows, unnest([0, 5, 10]) AS shifts(minutes)
GROUP BY road_id, window_start
