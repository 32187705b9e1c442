-- The distance from every footprint's centre to every line.
SELECT pk, road_id, min(sqrt((x - x0 - along * dx) ** 2 + (y - y0 - along * dy) ** 2)) AS distance_m
FROM (SELECT *, if(dx = 0 AND dy = 0, 0,
             least(1, greatest(0, ((x - x0) * dx + (y - y0) * dy) / (dx * dx + dy * dy)))) AS along
      FROM road_segments, (SELECT pk, x, y FROM footprints))
GROUP BY pk, road_id
