-- Every building update beside the current building. UTM is inverted with Snyder's series, and distances are chords.
WITH zoned AS (
    SELECT *, (2 - 1 / 298.257223563) / 298.257223563 AS e2, e2 / (1 - e2) AS ep2, 1 / 595.514447126 AS n,
           (y - if(epsg > 32700, 1e7, 0)) / 0.9996 / 6378137
               / (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256 - 175 * e2 ** 4 / 16384) AS mu,
           mu + (3 * n / 2 - 27 * n ** 3 / 32) * sin(2 * mu) + (21 * n ** 2 / 16 - 55 * n ** 4 / 32) * sin(4 * mu)
              + 151 * n ** 3 / 96 * sin(6 * mu) + 1097 * n ** 4 / 512 * sin(8 * mu) AS foot,
           ep2 * cos(foot) ** 2 AS c, tan(foot) ** 2 AS t, 1 - e2 * sin(foot) ** 2 AS w,
           (x - 500000) * sqrt(w) / 6378137 / 0.9996 AS d
    FROM points WHERE source = 'building_updates' AND vertex_no >= 0
), converted AS (
    SELECT row_no,
           coalesce(lon, 6 * (epsg % 100) - 183 + degrees((d - (1 + 2 * t + c) * d ** 3 / 6
               + (5 - 2 * c + 28 * t - 3 * c * c + 8 * ep2 + 24 * t * t) * d ** 5 / 120) / cos(foot))) AS east,
           coalesce(lat, degrees(foot - tan(foot) * w / (1 - e2) * (d ** 2 / 2
               - (5 + 3 * t + 10 * c - 4 * c * c - 9 * ep2) * d ** 4 / 24
               + (61 + 90 * t + 298 * c + 45 * t * t - 252 * ep2 - 3 * c * c) * d ** 6 / 720))) AS north
    FROM zoned
), judged AS (
    SELECT u.*, east, north, b.height AS old_height, b.pop AS old_pop,
           radians(east) AS a, radians(north) AS p,
           radians((min_lon + max_lon) / 2) AS old_a, radians((min_lat + max_lat) / 2) AS old_p,
           CASE WHEN NOT (u.epsg IN (3003, 3857, 4326) OR u.epsg // 100 IN (326, 327) AND u.epsg % 100 BETWEEN 1 AND 60)
                THEN 'unsupported_system' WHEN east IS NULL THEN 'no_geometry' WHEN u.pk IS NULL THEN 'no_key'
                WHEN b.pk IS NULL THEN 'new' ELSE 'known' END AS status
    FROM building_updates AS u
    LEFT JOIN (SELECT row_no, (min(east) + max(east)) / 2 AS east, (min(north) + max(north)) / 2 AS north
               FROM converted GROUP BY row_no) USING (row_no)
    LEFT JOIN current_buildings AS b ON b.pk = u.pk
)
SELECT row_no, pk, status,
       if(status != 'unsupported_system', east, NULL) AS lon, if(status != 'unsupported_system', north, NULL) AS lat,
       if(status = 'known', 2 * 6371000 * asin(sqrt((cos(p) * cos(a) - cos(old_p) * cos(old_a)) ** 2
          + (cos(p) * sin(a) - cos(old_p) * sin(old_a)) ** 2 + (sin(p) - sin(old_p)) ** 2) / 2), NULL) AS shift_m,
       if(status = 'known', finite(height) - old_height, NULL) AS height_change,
       if(status = 'known', finite(pop) - old_pop, NULL) AS pop_change
FROM judged
