-- The unbroken runs of congested steps of each road.
SELECT road_id, min(begin_at) AS begin_at, max(end_at) AS end_at, count(*) AS n_totals, sum(vehicles) AS vehicles,
       vehicle_weighted(speed) AS speed, min(speed_relative) AS min_speed_relative
FROM (SELECT *, epoch(begin_at) / 300 - row_number() OVER (PARTITION BY road_id ORDER BY begin_at) AS run
      FROM regular_totals
      WHERE round(speed_relative, 6) < 0.5)
GROUP BY road_id, run
