-- The pairs of lines that share an end, each line with itself included.
WITH ends AS (SELECT road_id, unnest([tail, head]) AS junction FROM lines)
SELECT DISTINCT a.road_id, b.road_id AS other_id FROM ends AS a JOIN ends AS b USING (junction)
