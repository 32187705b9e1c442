-- The delivered readings with the current buildings whose key has the same text.
SELECT reading.pk, begin_at, end_at, file_id, lden, laeq, height, pop, geom_type IS NOT NULL AS has_geometry
FROM delivered_readings AS reading LEFT JOIN current_buildings AS building ON reading.pk = building.pk::VARCHAR
