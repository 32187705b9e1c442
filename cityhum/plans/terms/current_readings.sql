-- The last row with valid times per building and interval.
SELECT *, epoch(end_at - begin_at) AS seconds FROM noise_rows
WHERE begin_at IS NOT NULL AND end_at IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY pk, begin_at, end_at)
