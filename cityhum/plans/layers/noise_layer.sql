-- The current readings with their current buildings.
SELECT reading.row_no, pk::VARCHAR AS pk, begin_at, end_at, lden, laeq, height, pop, geom_type, lon, lat
FROM current_readings AS reading LEFT JOIN current_buildings USING (pk)
