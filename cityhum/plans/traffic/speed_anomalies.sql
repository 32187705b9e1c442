-- The totals whose speed is more than 3.5 robust deviations from their road's median.
SELECT *, (speed - median_speed) / (1.4826 * mad) AS score
FROM (SELECT *, median(abs(speed - median_speed)) OVER (PARTITION BY road_id) AS mad
      FROM (SELECT road_id, begin_at, speed, median(speed) OVER (PARTITION BY road_id) AS median_speed
            FROM regular_totals))
WHERE mad >= 1e-6 AND round(abs(score), 6) > 3.5
