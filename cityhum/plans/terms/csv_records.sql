-- The fields of every record of the delivered CSV files. Record 1 is the header.
SELECT file_id, record_no,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
FROM noise_files,
     unnest(regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'))
         WITH ORDINALITY AS records(record, record_no)
WHERE lower(file_path) LIKE '%.csv'
