-- Every building row with missing numbers as null, and with its shape if that is readable.
SELECT * EXCLUDE (geom) REPLACE (finite(height) AS height, finite(pop) AS pop)
FROM buildings LEFT JOIN (SELECT * FROM shapes WHERE source = 'buildings') USING (row_no)
