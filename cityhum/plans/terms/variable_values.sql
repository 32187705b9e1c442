-- The value of every variable for every total. Of two meanings of a name, the earlier wins.
WITH per_class AS (
    SELECT road_id, begin_at, end_at, name,
           CASE WHEN count(vclass) > 0
                AND is_dated THEN coalesce(sum(flow) FILTER (vclass = name), 0) END AS class_flow,
           coalesce(sum(speed * flow) FILTER (vclass = name), 0) / nullif(class_flow, 0) AS class_speed
    FROM dated_rows,
         (SELECT vclass AS name, count(end_at - begin_at) > 0 AS is_dated
          FROM traffic_rows WHERE vclass IS NOT NULL GROUP BY vclass)
    GROUP BY road_id, begin_at, end_at, name, is_dated
)
SELECT * FROM (
    SELECT road_id, begin_at, end_at, 0 AS meaning, unnest(['vehicles', 'speed', 'speedRelative']) AS var_name,
           unnest([vehicles, speed, speed_relative]) AS value
    FROM totals
    UNION ALL SELECT road_id, begin_at, end_at, 1, name, class_flow FROM per_class
    UNION ALL SELECT road_id, begin_at, end_at, 2, name || '_s', class_speed FROM per_class
)
QUALIFY meaning = min(meaning) OVER (PARTITION BY var_name)
