-- The readings that every traffic frame shows.
SELECT begin_at, end_at, sum(n)::BIGINT AS n_readings, count(pk) AS n_buildings, min(low) AS min_laeq,
       max(high) AS max_laeq,
       coalesce(sum(pop) FILTER (high >= 65), 0) AS loud_pop
FROM (SELECT frame.begin_at, frame.end_at, pk, count(row_no) AS n, min(laeq) AS low, max(laeq) AS high
      FROM frames AS frame
      LEFT JOIN current_readings AS reading ON reading.end_at >= frame.begin_at AND reading.begin_at <= frame.end_at
      GROUP BY ALL)
LEFT JOIN current_buildings USING (pk)
GROUP BY ALL
