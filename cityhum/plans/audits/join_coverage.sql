-- Measurement and geometry rows per road and building key.
SELECT layer_name, key_text, count(*) FILTER (is_fact) AS fact_rows, count(*) FILTER (NOT is_fact) AS shape_rows,
       count(geom_type) AS readable_rows,
       CASE WHEN shape_rows = 0 THEN 'unknown_key' WHEN fact_rows = 0 THEN 'unmeasured'
            WHEN readable_rows = 0 THEN 'no_geometry'
            WHEN shape_rows > 1 THEN 'repeated_key' ELSE 'ok' END AS status
FROM (SELECT 'traffic' AS layer_name, road_id AS key_text, false AS is_fact, geom_type FROM road_rows
      UNION ALL SELECT 'traffic', road_id, true, NULL FROM traffic_counts
      UNION ALL SELECT 'noise', pk::VARCHAR, false, geom_type FROM building_rows
      UNION ALL SELECT 'noise', pk::VARCHAR, true, NULL FROM noise_readings)
WHERE key_text IS NOT NULL
GROUP BY layer_name, key_text
