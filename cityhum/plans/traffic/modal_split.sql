-- Flow, speed and share of every class per hour, per day and overall.
SELECT *, if(sum(flow) OVER period > 0, flow / sum(flow) OVER period, NULL) AS flow_share
FROM (SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', begin_at)
     WHEN 'day' THEN begin_at::DATE END AS period_start,
             vclass, coalesce(sum(flow), 0) AS flow, flow_weighted(speed) AS speed
      FROM dated_rows, unnest(['hour', 'day', 'all']) AS grains(grain)
      GROUP BY grain, period_start, vclass)
WINDOW period AS (PARTITION BY grain, period_start)
