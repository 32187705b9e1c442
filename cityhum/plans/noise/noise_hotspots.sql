-- The loud footprints, grouped by chains of steps of at most 100 metres.
WITH RECURSIVE loud AS (
    SELECT pk, x, y, pop, laeq FROM footprints JOIN building_levels USING (pk) WHERE round(laeq, 6) >= 65
), links AS MATERIALIZED (
    SELECT a.pk, b.pk AS other FROM loud AS a JOIN loud AS b ON sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 100
), reached AS (
    SELECT pk AS origin, pk FROM loud
    UNION
    SELECT origin, other FROM reached JOIN links USING (pk) WHERE origin < other
)
SELECT pk, laeq, hotspot_id, count(*) OVER hotspot AS n_buildings, coalesce(sum(pop) OVER hotspot, 0) AS hotspot_pop
FROM loud JOIN (SELECT pk, min(origin) AS hotspot_id FROM reached GROUP BY pk) USING (pk)
WINDOW hotspot AS (PARTITION BY hotspot_id)
