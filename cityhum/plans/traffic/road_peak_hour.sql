-- Each road's busiest sixty minutes of each day.
SELECT *, if(day_vehicles > 0, peak_vehicles / day_vehicles, NULL) AS peak_share
FROM (SELECT a.road_id, a.begin_at::DATE AS begin_day, a.begin_at AS peak_start,
             sum(b.vehicles) FILTER (epoch(b.begin_at - a.begin_at) BETWEEN 0 AND 3599) AS peak_vehicles,
             (count(*) FILTER (epoch(b.begin_at - a.begin_at) BETWEEN 0 AND 3599))::INT AS peak_totals,
             sum(b.vehicles) AS day_vehicles
      FROM regular_totals AS a JOIN regular_totals AS b ON a.road_id = b.road_id AND a.begin_at::DATE = b.begin_at::DATE
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY road_id, begin_day ORDER BY peak_vehicles DESC, peak_start) = 1
