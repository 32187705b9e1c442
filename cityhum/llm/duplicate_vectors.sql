WITH RECURSIVE
vectors AS MATERIALIZED (SELECT row_number() OVER () AS node, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT x.node AS a, y.node AS b FROM usable x JOIN usable y ON x.label = y.label AND x.node != y.node
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) END >= 0.98
),
reached AS (SELECT node, vec_id AS other_id FROM vectors UNION SELECT b, other_id FROM reached JOIN links ON a = node)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, min(other_id) AS component_id,
    vec_id IS NOT DISTINCT FROM min(other_id) AS kept
FROM vectors JOIN reached USING (node)
GROUP BY node, vec_id
