-- The first ten intervals of the raw traffic, with figures on the whole table.
SELECT (row_number() OVER (ORDER BY begin_at NULLS LAST, end_at NULLS LAST) - 1)::INT AS interval_no, *,
       'begin_at,end_at' AS time_columns
FROM (SELECT DISTINCT begin_at, end_at FROM traffic_counts),
     (SELECT count(*) AS row_count, min(begin_at) AS min_begin, max(end_at) AS max_end,
             count(DISTINCT begin_at::DATE) AS distinct_days
      FROM traffic_counts)
QUALIFY interval_no < 10
