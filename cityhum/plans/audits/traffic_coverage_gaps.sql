-- The uncovered periods of each road.
SELECT road_id, reach AS gap_start, begin_at AS gap_end, epoch(begin_at - reach) AS gap_seconds,
       (row_number() OVER (PARTITION BY road_id ORDER BY begin_at))::INT AS gap_no
FROM (SELECT *, max(end_at) OVER (PARTITION BY road_id ORDER BY begin_at ROWS BETWEEN UNBOUNDED PRECEDING
     AND 1 PRECEDING) AS reach
      FROM totals
      WHERE road_id IS NOT NULL AND end_at > begin_at)
WHERE reach < begin_at
