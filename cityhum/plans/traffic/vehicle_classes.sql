-- Every class with its rows, roads and flow.
SELECT vclass, (row_number() OVER (ORDER BY vclass) - 1)::INT AS class_no, count(*) AS row_count,
       count(*) FILTER (is_dated) AS dated_rows, count(DISTINCT road_id) FILTER (is_dated) AS n_roads,
       coalesce(sum(flow) FILTER (is_dated), 0) AS flow
FROM (SELECT *, begin_at IS NOT NULL AND end_at IS NOT NULL AS is_dated FROM traffic_rows)
WHERE vclass IS NOT NULL
GROUP BY vclass
