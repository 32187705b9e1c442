-- The current readings, which a file's order has to give just as their row numbers do.
SELECT pk::VARCHAR AS pk, begin_at, end_at, lden, laeq FROM current_readings
