-- One total per road and interval.
SELECT road_id, begin_at, end_at, coalesce(sum(flow), 0) AS vehicles,
       flow_weighted(speed) AS speed, flow_weighted(speed_relative) AS speed_relative, count(*) AS n_rows
FROM dated_rows
GROUP BY road_id, begin_at, end_at
