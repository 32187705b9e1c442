-- Each interval's size and range, as if all rows had arrived at once.
SELECT begin_at, end_at, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_totals,
       min(vehicles) AS min_vehicles, max(vehicles) AS max_vehicles
FROM totals
GROUP BY ALL
