-- A JSON value if it is a number, NaN and infinities included, else null.
CASE WHEN json_type($value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST($value ->> '$' AS DOUBLE) END
