-- Every footprint's nearest lines.
SELECT pk, min(road_id) AS road_id, min(distance_m) AS distance_m, count(road_id)::INT AS n_tied
FROM footprints
LEFT JOIN (SELECT * FROM road_distances QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY pk) + 1e-6) USING (pk)
GROUP BY pk
