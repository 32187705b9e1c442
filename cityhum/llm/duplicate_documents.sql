WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT node, count(*) AS n_shingles FROM shingles GROUP BY node),
shared AS (
    SELECT x.node AS a, y.node AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.node != y.node GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)
),
reached AS (SELECT node, doc_id AS other_id FROM texts UNION SELECT b, other_id FROM reached JOIN links ON a = node)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other_id) AS component_id
FROM texts LEFT JOIN sizes USING (node) JOIN reached USING (node)
GROUP BY node, doc_id, n_shingles
