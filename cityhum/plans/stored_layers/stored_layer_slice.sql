-- The stored features that touch the default window, with the range of their speed per file.
SELECT file_id, feature_no, begin_at, end_at, value AS speed,
       min(value) OVER (PARTITION BY file_id) AS min_value, max(value) OVER (PARTITION BY file_id) AS max_value
FROM (SELECT *, [time_text(text) FOR text IN json_extract_string(properties, ['begin', 'start', 'end'])] AS times,
             coalesce(times[1], times[2]) AS begin_at, coalesce(times[3], begin_at) AS end_at
      FROM features)
LEFT JOIN (SELECT * FROM feature_measures WHERE var_name = 'speed') USING (file_id, feature_no)
WHERE end_at >= '2026-05-12 08:00:00' AND (begin_at IS NULL OR begin_at <= '2026-05-12 09:00:00')
