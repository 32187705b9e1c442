-- The totals of each begin day in brief.
SELECT begin_at::DATE AS begin_day, count(*) AS n_totals, count(DISTINCT road_id) AS n_roads,
       sum(vehicles) AS vehicles, vehicle_weighted(speed) AS speed, max(end_at) AS max_end
FROM totals
GROUP BY begin_day
