-- The values that are exactly one well-formed geometry, and their kind.
SELECT source, row_no,
       ['Point', 'LineString', 'Polygon', 'MultiPoint', 'MultiLineString', 'MultiPolygon'][kind] AS geom_type
FROM wkb_steps
JOIN stored_geometry USING (source, row_no)
ANTI JOIN (SELECT source, row_no
           FROM wkb_steps LEFT JOIN wkb_vertices USING (source, row_no, member_no, ring_no)
           WHERE size IS NOT NULL
           GROUP BY source, row_no, kind, size, member_no, ring_no
           HAVING NOT bool_and(isfinite(x) AND isfinite(y)) OR (kind IN (2, 5) AND size = 1)
               OR (kind IN (3, 6) AND (size < 4 OR arg_min([x, y], vertex_no) != arg_max([x, y], vertex_no)))
          ) USING (source, row_no)
WHERE ok AND members_left + rings_left = 0 AND used = length(digits)
