-- The current readings after the delivered ones have replaced or joined them.
SELECT pk, begin_at, end_at, if(file_id IS NULL, stored.lden, delivered.lden) AS lden,
       if(file_id IS NULL, stored.laeq, delivered.laeq) AS laeq,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN row_no IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome, file_id
FROM (SELECT * EXCLUDE (pk), [pk::VARCHAR] AS key FROM current_readings) AS stored
FULL JOIN (SELECT * EXCLUDE (pk), [pk] AS key FROM delivered_readings) AS delivered USING (key, begin_at, end_at),
     unnest(key) AS keys(pk)
