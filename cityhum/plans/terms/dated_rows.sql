-- The counts that have both times.
SELECT * FROM traffic_rows WHERE begin_at IS NOT NULL AND end_at IS NOT NULL
