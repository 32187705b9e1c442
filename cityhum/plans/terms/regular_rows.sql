-- The counts that have a road and cover exactly one five-minute step.
SELECT * FROM traffic_rows
WHERE road_id IS NOT NULL AND epoch_us(begin_at) % 300000000 = 0 AND end_at = begin_at + INTERVAL 5 MINUTE
