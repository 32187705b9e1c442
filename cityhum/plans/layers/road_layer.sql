-- Every vertex of every readable road in WGS84.
SELECT row_no, coalesce(vertex_no, 0) AS vertex_no, road_id, geom_type, member_no, ring_no, v.lon, v.lat
FROM road_rows LEFT JOIN vertices AS v USING (source, row_no)
WHERE geom_type IS NOT NULL
