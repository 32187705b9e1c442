-- The range of speed among the totals that touch the default window.
SELECT min(speed) AS min_value, max(speed) AS max_value
FROM totals
WHERE end_at >= '2026-05-12 08:00:00' AND begin_at <= '2026-05-12 09:00:00'
