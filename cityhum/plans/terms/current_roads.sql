-- The last row of each road.
SELECT * FROM road_rows WHERE road_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY road_id)
