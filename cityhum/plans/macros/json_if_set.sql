-- A JSON value unless it is null, false, 0 or empty.
CASE WHEN CAST($value AS VARCHAR) NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') THEN $value END
