-- Each road's exact copies, the flow they add, and its keys with differing rows.
SELECT road_id, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS extra_copies,
       coalesce(sum(flow), 0) AS flow, coalesce(sum(flow) FILTER (copy_no > 1), 0) AS copied_flow,
       count(*) FILTER (copy_no = 1 AND version_no = 2) AS conflicting_keys
FROM (SELECT *,
             row_number() OVER (PARTITION BY road_id, begin_at, end_at, vclass, entered, exited, speed,
                  speed_relative) AS copy_no,
             dense_rank() OVER (PARTITION BY road_id, begin_at, end_at, vclass
                                ORDER BY entered, exited, speed, speed_relative) AS version_no
      FROM dated_rows)
GROUP BY road_id
