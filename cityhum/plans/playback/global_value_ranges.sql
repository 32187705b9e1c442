-- The all-time range of every variable.
SELECT var_name, (row_number() OVER (ORDER BY var_name) - 1)::INT AS var_no,
       count(value) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM (SELECT var_name, value FROM variable_values UNION ALL SELECT unnest(['vehicles', 'speed', 'speedRelative']), NULL)
GROUP BY var_name
