-- The current readings that have a building and a level, and end after they begin.
SELECT * FROM current_readings WHERE pk IS NOT NULL AND laeq IS NOT NULL AND end_at > begin_at
