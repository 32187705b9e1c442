-- The current buildings after the accepted updates have replaced or joined them.
WITH accepted AS (
    SELECT * FROM building_updates JOIN shapes USING (row_no)
    WHERE source = 'building_updates' AND pk IS NOT NULL AND n_vertices > 0
         AND coalesce(epsg, 3857) IN (3003, 3857, 4326)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY pk)
)
SELECT pk, if(pk IN (SELECT pk FROM current_buildings), 'replaced', 'inserted') AS outcome, row_no AS update_row,
       finite(height) AS height, finite(pop) AS pop, geom_type, lon, lat
FROM accepted
UNION ALL
SELECT pk, 'kept', NULL, height, pop, geom_type, lon, lat FROM current_buildings ANTI JOIN accepted USING (pk)
