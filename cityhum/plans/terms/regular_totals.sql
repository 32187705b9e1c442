-- The totals that have a road and cover exactly one five-minute step.
SELECT * FROM totals SEMI JOIN regular_rows USING (road_id, begin_at, end_at)
