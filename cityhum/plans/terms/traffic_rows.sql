-- The raw counts with missing numbers as null, and each row's flow.
SELECT *, (entered + exited) / 2 AS flow
FROM (SELECT road_id, begin_at, end_at, vclass, finite(entered) AS entered, finite(exited) AS exited,
             finite(speed) AS speed, finite(speed_relative) AS speed_relative
      FROM traffic_counts)
