-- Each road's two newest totals, as if all rows had arrived at once.
SELECT road_id, begin_at, vehicles, speed, speed_relative,
       lag(begin_at) OVER history AS previous_begin, lag(vehicles) OVER history AS previous_vehicles
FROM regular_totals
WINDOW history AS (PARTITION BY road_id ORDER BY begin_at)
QUALIFY lead(begin_at) OVER history IS NULL
