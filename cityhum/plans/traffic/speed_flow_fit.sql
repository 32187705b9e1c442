-- Each road's least-squares line of speed on vehicles.
SELECT road_id, n_totals, if(is_flat, mean_speed, intercept) AS free_speed,
       if(is_flat OR abs(slope) < 1e-9, 0, slope) AS slope,
       CASE WHEN is_flat THEN NULL WHEN r2 < 1e-9 THEN 0 ELSE r2 END AS r_squared
FROM (SELECT road_id, count(*) AS n_totals, max(speed) - min(speed) < 1e-6 AS is_flat, avg(speed) AS mean_speed,
             regr_intercept(speed, vehicles) AS intercept, regr_slope(speed, vehicles) AS slope,
             regr_r2(speed, vehicles) AS r2
      FROM regular_totals
      WHERE vehicles > 0
      GROUP BY road_id
      HAVING n_totals >= 3 AND count(DISTINCT vehicles) > 1)
