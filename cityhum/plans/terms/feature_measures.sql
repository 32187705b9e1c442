-- The numeric and boolean properties of all features. NaN and infinities are listed with a null value.
SELECT file_id, feature_no, var_name, finite(number) AS value
FROM (SELECT file_id, feature_no, entry.key AS var_name,
             if(entry.type = 'BOOLEAN', (entry.value = 'true')::DOUBLE, json_number(entry.value)) AS number
      FROM features, json_each(properties) AS entry)
WHERE number IS NOT NULL
