-- Every raw reading accounted for as invalid, replaced or kept.
SELECT raw_rows, invalid_rows, raw_rows - invalid_rows - layer_rows AS replaced_rows, kept.*
FROM (SELECT count(*) AS raw_rows, count(*) - count(end_at - begin_at) AS invalid_rows FROM noise_rows),
     (SELECT count(*) AS layer_rows, count(DISTINCT pk) AS n_buildings,
             count(DISTINCT pk) FILTER (pk NOT IN (SELECT pk FROM buildings WHERE pk IS NOT NULL)) AS unknown_buildings,
             min(begin_at) AS min_begin, max(end_at) AS max_end
      FROM current_readings) AS kept
