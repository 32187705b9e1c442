-- The typed records of the files that have all required headers.
SELECT file_id, record_no, pk, time_text(begin_text) AS begin_at, time_text(end_text) AS end_at,
       number_text(lden) AS lden, number_text(laeq) AS laeq
FROM (SELECT file_id, record_no, fields[list_position(header, 'PK')] AS pk,
             fields[list_position(header, 'begin')] AS begin_text, fields[list_position(header, 'end')] AS end_text,
             fields[list_position(header, 'Lden')] AS lden, fields[list_position(header, 'LAeq')] AS laeq
      FROM csv_records JOIN (SELECT file_id, fields AS header FROM csv_records WHERE record_no = 1) USING (file_id)
      WHERE record_no > 1 AND list_has_all(header, ['PK', 'begin', 'end', 'Lden', 'LAeq']))
