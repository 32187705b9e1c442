-- Why each delivered file would be refused, or how many valid records it has.
SELECT file_id,
       CASE WHEN lower(file_path) NOT LIKE '%.csv' THEN 'unsupported_format' WHEN file_text IS NULL THEN 'absent'
            WHEN list_has_any(names, ['PK', 'begin', 'end']) THEN 'missing_columns'
            WHEN len(names) > 0 THEN 'missing_measures'
            WHEN n_valid > 0 THEN 'ok' ELSE 'no_valid_rows' END AS status,
       if(status LIKE 'missing%', array_to_string(names, ','), NULL) AS lacking,
       if(status IN ('ok', 'no_valid_rows'), coalesce(n, 0), NULL) AS n_records,
       if(status IN ('ok', 'no_valid_rows'), coalesce(n_valid, 0), NULL) AS valid_records
FROM (SELECT *, [name FOR name IN ['PK', 'begin', 'end', 'Lden', 'LAeq']
     IF list_position(fields, name) IS NULL] AS names
      FROM noise_files LEFT JOIN (SELECT * FROM csv_records WHERE record_no = 1) USING (file_id))
LEFT JOIN (SELECT file_id, count(*) AS n, count(end_at - begin_at) AS n_valid FROM delivered_rows GROUP BY file_id)
     USING (file_id)
