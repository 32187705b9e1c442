WITH corpus AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM corpus
),
vocabulary AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc_no) >= 3
),
counts AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM corpus)
    LEFT JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
),
departures AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
           sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own
    JOIN shares other ON own.lang = other.lang AND own.term IS NOT DISTINCT FROM other.term
    WHERE own.source != other.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM departures
QUALIFY part = 'pair' OR rank <= 200
