-- The rows with a time that is not ISO text, each time read by the first layout that fits.
WITH unread AS (
    SELECT * FROM (SELECT 'traffic_uploads' AS table_name, row_no, begin_text, end_text FROM traffic_uploads
                   UNION ALL SELECT 'noise_readings', row_no, begin_text, end_text FROM noise_readings)
    WHERE time_text(begin_text) IS NULL OR time_text(end_text) IS NULL
), tried AS (
    SELECT *, [[time_text(text)] || [
                   if(strftime(try_strptime(trim(text), '%m/%d/%Y %H:%M'), '%m/%d/%Y %H:%M') = trim(text),
                      try_strptime(trim(text), '%m/%d/%Y %H:%M'), NULL),
                   if(strftime(try_strptime(trim(text), '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M') = trim(text),
                      try_strptime(trim(text), '%d/%m/%Y %H:%M'), NULL),
                   if(strftime(try_strptime(trim(text), '%Y%m%dT%H%M%S'), '%Y%m%dT%H%M%S') = trim(text),
                      try_strptime(trim(text), '%Y%m%dT%H%M%S'), NULL)]
               FOR text IN [begin_text, end_text]] AS times,
           [list_position([year(time) > 0 FOR time IN own], true) FOR own IN times] AS places
    FROM unread
)
SELECT table_name, row_no, times[1][places[1]] AS begin_at, times[2][places[2]] AS end_at,
       (places[1] - 1)::INT AS begin_layout, (places[2] - 1)::INT AS end_layout,
       places[1] + places[2] IS NOT NULL AS recovered
FROM tried
