-- The readings that were delivered more than once.
SELECT pk, begin_at, end_at, count(*) AS n_versions,
       first(laeq ORDER BY row_no) AS first_laeq, last(laeq ORDER BY row_no) AS last_laeq,
       count(*) FILTER (changed) AS n_changes, last_laeq IS NULL AND count(laeq) > 0 AS lost_value
FROM (SELECT *, row_number() OVER history > 1
                AND (lden IS DISTINCT FROM lag(lden) OVER history
                     OR laeq IS DISTINCT FROM lag(laeq) OVER history) AS changed
      FROM noise_rows
      WHERE begin_at IS NOT NULL AND end_at IS NOT NULL
      WINDOW history AS (PARTITION BY pk, begin_at, end_at ORDER BY row_no))
GROUP BY pk, begin_at, end_at
HAVING n_versions > 1
