-- A JSON value if it is a string, else null.
CASE WHEN json_type($value) = 'VARCHAR' THEN $value ->> '$' END
