-- Noise per 250 m cell and hour.
SELECT floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, hour_start,
       count(*) AS n_readings, count(DISTINCT pk) AS n_buildings, energy_mean(laeq) AS laeq, max(laeq) AS max_laeq,
       coalesce(sum(pop) FILTER (reading_no = 1), 0) AS pop
FROM (SELECT *, date_trunc('hour', begin_at) AS hour_start,
             row_number() OVER (PARTITION BY pk, hour_start) AS reading_no
      FROM usable_readings)
JOIN footprints USING (pk)
GROUP BY cell_x, cell_y, hour_start
