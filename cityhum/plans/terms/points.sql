-- Every vertex of every readable geometry, and as vertex -1 its centre, also in WGS84.
-- EPSG:3003 is inverted with Snyder's series and the latitude is iterated, independently of the library's formulas.
WITH stored AS (
    SELECT * FROM wkb_vertices SEMI JOIN readable_geometry USING (source, row_no)
), located AS (
    SELECT * EXCLUDE (digits, epsg), coalesce(epsg, 3857) AS epsg
    FROM (SELECT * FROM stored
          UNION ALL BY NAME
          SELECT source, row_no, -1 AS vertex_no, (min(x) + max(x)) / 2 AS x, (min(y) + max(y)) / 2 AS y
          FROM stored GROUP BY source, row_no)
    JOIN stored_geometry USING (source, row_no)
), footpoint AS (
    SELECT *, (2 - 1 / 297) / 297 AS e2, e2 / (1 - e2) AS ep2, 1 / 593 AS n,
           y / 0.9996 / 6378388 / (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256 - 175 * e2 ** 4 / 16384) AS mu,
           mu + (3 * n / 2 - 27 * n ** 3 / 32) * sin(2 * mu) + (21 * n ** 2 / 16 - 55 * n ** 4 / 32) * sin(4 * mu)
              + 151 * n ** 3 / 96 * sin(6 * mu) + 1097 * n ** 4 / 512 * sin(8 * mu) AS foot
    FROM located
), series AS (
    SELECT *, ep2 * cos(foot) ** 2 AS c, tan(foot) ** 2 AS t, 1 - e2 * sin(foot) ** 2 AS w,
           (x - 1500000) * sqrt(w) / 6378388 / 0.9996 AS d
    FROM footpoint
), geodetic AS (
    SELECT *,
           foot - tan(foot) * w / (1 - e2) * (d ** 2 / 2 - (5 + 3 * t + 10 * c - 4 * c * c - 9 * ep2) * d ** 4 / 24
               + (61 + 90 * t + 298 * c + 45 * t * t - 252 * ep2 - 3 * c * c) * d ** 6 / 720) AS phi,
           radians(9) + (d - (1 + 2 * t + c) * d ** 3 / 6
               + (5 - 2 * c + 28 * t - 3 * c * c + 8 * ep2 + 24 * t * t) * d ** 5 / 120) / cos(foot) AS lam
    FROM series
), geocentric AS (
    SELECT *, 6378388 / sqrt(1 - e2 * sin(phi) ** 2) * (1 - 11.68e-6) AS scaled, radians(1 / 3600) AS arc,
           scaled * cos(phi) * cos(lam) AS gx, scaled * cos(phi) * sin(lam) AS gy, scaled * (1 - e2) * sin(phi) AS gz
    FROM geodetic
), shifted AS (
    SELECT *, gx - 104.1 + arc * (-0.714 * gy - 2.917 * gz) AS sx, gy - 49.1 + arc * (0.714 * gx - 0.971 * gz) AS sy,
           gz - 9.9 + arc * (2.917 * gx + 0.971 * gy) AS sz, (2 - 1 / 298.257223563) / 298.257223563 AS f2
    FROM geocentric
)
SELECT source, row_no, epsg, vertex_no, member_no, ring_no, x, y,
       CASE epsg WHEN 4326 THEN x WHEN 3857 THEN degrees(x / 6378137) WHEN 3003 THEN degrees(atan2(sy, sx)) END AS lon,
       CASE epsg WHEN 4326 THEN y WHEN 3857 THEN degrees(atan(sinh(y / 6378137)))
            WHEN 3003 THEN degrees(list_reduce(range(8)::DOUBLE[], lambda guess, pass: atan2(
                sz + f2 * 6378137 * sin(guess) / sqrt(1 - f2 * sin(guess) ** 2), sqrt(sx * sx + sy * sy))))
       END AS lat
FROM shifted
