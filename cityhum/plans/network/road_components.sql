-- Each line's connected network.
WITH RECURSIVE reached AS (
    SELECT road_id AS origin, road_id FROM lines
    UNION
    SELECT origin, other_id FROM reached JOIN meetings USING (road_id) WHERE origin < other_id
)
SELECT road_id, component_id, count(*) OVER component AS n_roads, sum(length_m) OVER component AS length_m
FROM lines JOIN (SELECT road_id, min(origin) AS component_id FROM reached GROUP BY road_id) USING (road_id)
WINDOW component AS (PARTITION BY component_id)
