-- The features of all readable layers.
SELECT file_id, (position - 1)::INT AS feature_no, feature -> 'geometry' AS geometry,
       if(json_type(feature, 'properties') = 'OBJECT', json_extract(feature, 'properties'), '{}'::JSON) AS properties
FROM layer_status,
     unnest(json_extract(if(status = 'ok', file_text, '{}'), '$.features[*]'))
          WITH ORDINALITY AS items(feature, position)
