-- Whether each stored layer is absent, corrupt or ok.
SELECT *, CASE WHEN file_text IS NULL THEN 'absent' WHEN NOT json_valid(file_text) THEN 'corrupt'
               WHEN json_type(file_text) = 'OBJECT' THEN 'ok' ELSE 'corrupt' END AS status
FROM layer_files
