-- The last record with valid times of the latest file, per key text and interval.
SELECT * FROM delivered_rows
WHERE begin_at IS NOT NULL AND end_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pk, begin_at, end_at ORDER BY file_id DESC, record_no DESC) = 1
