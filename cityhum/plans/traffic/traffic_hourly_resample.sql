-- Traffic per road and clock hour, each total shared by the time it spends there.
SELECT road_id, hour_start, count(*) AS n_totals, sum(vehicles) AS vehicles, vehicle_weighted(speed) AS speed,
       sum(seconds) AS measured_seconds
FROM (SELECT road_id, hour_start, speed,
             epoch(least(end_at, hour_start + INTERVAL 1 HOUR) - greatest(begin_at, hour_start)) AS seconds,
             vehicles * seconds / epoch(end_at - begin_at) AS vehicles
      FROM totals, unnest(range(date_trunc('hour', begin_at), end_at, INTERVAL 1 HOUR)) AS hours(hour_start)
      WHERE road_id IS NOT NULL AND end_at > begin_at)
GROUP BY road_id, hour_start
