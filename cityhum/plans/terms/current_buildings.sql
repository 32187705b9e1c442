-- The last row of each building.
SELECT * FROM building_rows WHERE pk IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY pk)
