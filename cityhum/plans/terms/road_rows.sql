-- Every road row with its shape, if that is readable.
SELECT * EXCLUDE (geom) FROM roads LEFT JOIN (SELECT * FROM shapes WHERE source = 'roads') USING (row_no)
