-- Totals of counts and uploads with the common classes as columns, once for every road row with their id.
WITH measured AS (
    SELECT * FROM all_traffic_rows WHERE begin_at IS NOT NULL AND end_at IS NOT NULL
), per_class AS (
    SELECT road_id, begin_at, end_at, name, coalesce(sum(flow), 0) AS vehicles,
           flow_weighted(speed) AS speed, flow_weighted(speed_relative) AS speed_relative,
           CASE WHEN count(vclass) > 0 AND name IN (SELECT vclass FROM measured)
                THEN coalesce(sum(flow) FILTER (vclass = name), 0) END AS class_flow,
           coalesce(sum(speed * flow) FILTER (vclass = name), 0) AS class_speed_flow
    FROM measured, unnest(['bicycle', 'bus', 'delivery', 'motorcycle', 'passenger', 'tram', 'truck']) AS classes(name)
    GROUP BY road_id, begin_at, end_at, name
), wide AS (
    SELECT road_id, begin_at, end_at, min(vehicles) AS vehicles, min(speed) AS speed,
           min(speed_relative) AS speed_relative,
           list(class_flow ORDER BY name) AS f, list(class_speed_flow / nullif(class_flow, 0) ORDER BY name) AS s
    FROM per_class
    GROUP BY road_id, begin_at, end_at
)
SELECT road_id, begin_at, end_at, row_no AS road_row, vehicles, speed, speed_relative,
       f[1] AS bicycle, s[1] AS bicycle_s, f[2] AS bus, s[2] AS bus_s, f[3] AS delivery, s[3] AS delivery_s,
       f[4] AS motorcycle, s[4] AS motorcycle_s, f[5] AS passenger, s[5] AS passenger_s,
       f[6] AS tram, s[6] AS tram_s, f[7] AS truck, s[7] AS truck_s, geom_type, lon, lat
FROM wide LEFT JOIN road_rows USING (road_id)
