-- The inverse-square-distance mean of the measured footprints around each unmeasured one.
WITH levelled AS (SELECT pk, x, y, laeq FROM footprints LEFT JOIN building_levels USING (pk))
SELECT pk, count(level)::INT AS n_donors, min(distance) AS nearest_m,
       sum(level / greatest(distance, 1) ** 2) / sum(1 / greatest(distance, 1) ** 2) AS laeq
FROM (SELECT site.pk, donor.laeq AS level, sqrt((site.x - donor.x) ** 2 + (site.y - donor.y) ** 2) AS distance
      FROM levelled AS site
      LEFT JOIN levelled AS donor ON donor.laeq IS NOT NULL
           AND sqrt((site.x - donor.x) ** 2 + (site.y - donor.y) ** 2) <= 150
      WHERE site.laeq IS NULL)
GROUP BY pk
