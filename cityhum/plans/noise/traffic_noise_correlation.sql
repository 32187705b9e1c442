-- The correlation of each building's hourly level with the flow that passes it.
SELECT pk, n_hours, mean_laeq, CASE WHEN is_flat THEN NULL WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation,
       CASE WHEN is_flat THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope
FROM (SELECT pk, count(*) AS n_hours, avg(y) AS mean_laeq, least(max(x) - min(x), max(y) - min(y)) < 1e-6 AS is_flat,
             corr(y, x) AS r, regr_slope(y, x) AS slope
      FROM (SELECT pk, date_trunc('hour', begin_at) AS hour_start, energy_mean(laeq) AS y
            FROM usable_readings GROUP BY ALL)
      JOIN (SELECT pk, date_trunc('hour', begin_at) AS hour_start, 10 * log10(avg(vehicles)) AS x
            FROM passing_roads JOIN regular_totals USING (road_id)
            GROUP BY ALL
            HAVING avg(vehicles) > 0) USING (pk, hour_start)
      GROUP BY pk)
WHERE n_hours >= 3
