-- Counts and uploads together. Only uploads have a row_no.
SELECT * FROM traffic_rows
UNION ALL BY NAME
SELECT * FROM upload_rows
