-- The running balance of vehicles on each road.
SELECT *, max(balance) OVER (PARTITION BY road_id ORDER BY begin_at) AS peak_balance
FROM (SELECT road_id, begin_at, sum(entered) AS entered, sum(exited) AS exited, sum(entered) - sum(exited) AS net,
             sum(sum(entered) - sum(exited)) OVER (PARTITION BY road_id ORDER BY begin_at) AS balance
      FROM regular_rows
      WHERE flow IS NOT NULL
      GROUP BY road_id, begin_at)
