-- Buildings and residents per noise band.
SELECT *, if(sum(pop) OVER () > 0, pop / sum(pop) OVER (), NULL) AS pop_share
FROM (SELECT CASE WHEN level IS NULL THEN 'unmeasured' WHEN level < 55 THEN 'under_55' WHEN level < 60 THEN '55_60'
                  WHEN level < 65 THEN '60_65' WHEN level < 70 THEN '65_70'
                  WHEN level < 75 THEN '70_75' ELSE '75_up' END AS band,
             count(*) AS n_buildings, coalesce(sum(pop), 0) AS pop
      FROM current_buildings
      LEFT JOIN (SELECT pk, round(energy_mean(lden), 6) AS level FROM current_readings WHERE seconds > 0 GROUP BY pk)
           USING (pk)
      GROUP BY band)
