-- The all-time range of every variable that has a value.
SELECT var_name, min(value) AS min_value, max(value) AS max_value
FROM variable_values WHERE value IS NOT NULL
GROUP BY var_name
