-- The totals of the lines in the default view that touch the default window.
SELECT road_id, begin_at, end_at, vehicles, speed, lon, lat,
       min(vehicles) OVER () AS min_value, max(vehicles) OVER () AS max_value
FROM totals JOIN lines USING (road_id)
WHERE end_at >= '2026-05-12 08:00:00' AND begin_at <= '2026-05-12 09:00:00'
  AND max_lon >= 7.563 AND min_lon <= 8.2 AND max_lat >= 43.9 AND min_lat <= 44.4
