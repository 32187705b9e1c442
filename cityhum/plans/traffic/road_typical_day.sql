-- Each road's usual flow and speed per hour of the day.
SELECT road_id, hour(begin_at)::INT AS hour_of_day, count(*) AS n_totals, count(DISTINCT begin_at::DATE)::INT AS n_days,
       avg(vehicles) AS mean_vehicles, stddev_samp(vehicles) AS sd_vehicles, median(speed) AS median_speed
FROM regular_totals
GROUP BY ALL
