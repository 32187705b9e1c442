-- The totals that touch the default window, with the range of their vehicles.
SELECT * EXCLUDE (n_rows), min(vehicles) OVER () AS min_value, max(vehicles) OVER () AS max_value
FROM totals
WHERE end_at >= '2026-05-12 08:00:00' AND begin_at <= '2026-05-12 09:00:00'
