-- The connected jams of every step.
WITH RECURSIVE jammed AS MATERIALIZED (
    SELECT begin_at, road_id, vehicles, speed, length_m
    FROM regular_totals JOIN lines USING (road_id)
    WHERE round(speed_relative, 6) < 0.5
), reached AS (
    SELECT begin_at, road_id AS origin, road_id FROM jammed
    UNION
    SELECT reached.begin_at, origin, other_id
    FROM reached JOIN meetings USING (road_id)
    JOIN jammed ON jammed.begin_at = reached.begin_at AND jammed.road_id = other_id
    WHERE origin < other_id
)
SELECT begin_at, cluster_id, count(*) AS n_roads, sum(length_m) AS length_m, sum(vehicles) AS vehicles,
       vehicle_weighted(speed) AS speed
FROM jammed JOIN (SELECT begin_at, road_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
     USING (begin_at, road_id)
GROUP BY begin_at, cluster_id
