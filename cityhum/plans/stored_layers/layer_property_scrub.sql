-- Every scalar of every stored feature's properties, with NaN and infinities as null.
WITH RECURSIVE nodes AS (
    SELECT file_id, feature_no, '' AS pointer, properties AS node FROM features
    UNION ALL
    SELECT file_id, feature_no, pointer || '/' || replace(replace(member.key, '~', '~0'), '/', '~1'), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), scalars AS (
    SELECT *, json_type(node) AS kind, json_number(node) AS number
    FROM nodes WHERE coalesce(kind, 'NULL') NOT IN ('OBJECT', 'ARRAY')
)
SELECT file_id, feature_no, pointer,
       CASE WHEN isfinite(number) THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean'
            ELSE 'null' END AS value_kind,
       if(kind = 'BOOLEAN', (node = 'true')::DOUBLE, finite(number)) AS number_value,
       json_text(node) AS text_value, coalesce(NOT isfinite(number), false) AS scrubbed
FROM scalars
