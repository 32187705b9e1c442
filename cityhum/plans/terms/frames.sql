-- The distinct intervals, numbered from 0.
SELECT row_number() OVER (ORDER BY begin_at, end_at) - 1 AS frame_no, begin_at, end_at
FROM (SELECT DISTINCT begin_at, end_at FROM dated_rows)
