-- The totals of counts and uploads together.
SELECT road_id, begin_at, end_at, coalesce(sum(flow), 0) AS vehicles,
       flow_weighted(speed) AS speed, flow_weighted(speed_relative) AS speed_relative,
       count(row_no) AS upload_rows, count(row_no) = count(*) AS is_new
FROM all_traffic_rows
WHERE begin_at IS NOT NULL AND end_at IS NOT NULL
GROUP BY road_id, begin_at, end_at
