-- The current readings with their buildings, as if all rows had arrived at once.
SELECT reading.row_no, pk::VARCHAR AS pk, begin_at, end_at, lden, laeq, height, pop
FROM current_readings AS reading LEFT JOIN current_buildings USING (pk)
