-- The numeric variables of every stored layer.
SELECT file_id, var_name, (row_number() OVER (PARTITION BY file_id ORDER BY var_name) - 1)::INT AS var_no,
       bool_or(feature_no = 0) AS in_first, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM feature_measures
WHERE var_name NOT IN ('id', 'begin', 'end', 'start')
GROUP BY file_id, var_name
