-- The totals that overlap others of their road.
SELECT a.road_id, a.begin_at, a.end_at, a.vehicles, count(*) AS n_overlaps,
       sum(epoch(least(a.end_at, b.end_at) - greatest(a.begin_at, b.begin_at))) AS overlap_seconds,
       bool_or(b.begin_at <= a.begin_at AND b.end_at >= a.end_at) AS contained
FROM totals AS a JOIN totals AS b ON a.road_id = b.road_id AND a.begin_at < b.end_at AND b.begin_at < a.end_at
WHERE a.end_at > a.begin_at AND b.end_at > b.begin_at AND (a.begin_at != b.begin_at OR a.end_at != b.end_at)
GROUP BY ALL
