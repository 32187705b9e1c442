-- The totals with their current road, as if all rows had arrived at once.
SELECT totals.*, row_no AS road_row, lon, lat FROM totals LEFT JOIN current_roads USING (road_id)
