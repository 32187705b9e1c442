-- Every vertex of every readable geometry, with the next one of its ring.
SELECT *, lead(x) OVER ring AS next_x, lead(y) OVER ring AS next_y
FROM points
WHERE vertex_no >= 0
WINDOW ring AS (PARTITION BY source, row_no, member_no, ring_no ORDER BY vertex_no)
