-- Every stored feature in brief.
SELECT file_id, feature_no, json_text(kind) AS geom_type, coalesce(len(positions), 0)::INT AS n_vertices,
       (positions[1]::DOUBLE[])[1] AS lon, (positions[1]::DOUBLE[])[2] AS lat,
       len(json_keys(properties))::INT AS n_properties, json_text(id) AS feature_id, finite(amount) AS vehicles
FROM (SELECT *, geometry -> 'type' AS kind, properties -> 'id' AS id, properties -> 'vehicles' AS given,
             json_number(given) AS amount,
             regexp_extract_all(json_extract(geometry, 'coordinates'), '\[[^\[\]]+\]') AS positions
      FROM features)
