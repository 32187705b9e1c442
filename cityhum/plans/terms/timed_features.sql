-- Each feature's begin and end, from the first time layout that applies.
WITH picked AS (
    SELECT file_id, feature_no, json_text(p.begin) AS begin_text, json_text(p.end) AS end_text,
           json_text(p.start) AS start_text,
           coalesce(json_if_set(p.timestamp), json_if_set(p.time), json_if_set(p.datetime)) AS instant,
           coalesce(json_if_set(p.date), json_if_set(p.day)) AS date,
           coalesce(json_if_set(p.hour), json_if_set(p.heure), p.h) AS hour
    FROM (SELECT *, json_transform(properties, '{"begin": "JSON", "end": "JSON", "start": "JSON", "timestamp": "JSON",
              "time": "JSON", "datetime": "JSON", "date": "JSON", "day": "JSON",
              "hour": "JSON", "heure": "JSON", "h": "JSON"}') AS p
          FROM features)
), texts AS (
    SELECT *, json_text(instant) AS instant_text, json_text(date) AS date_text,
           coalesce(json_number(hour), if(json_type(hour) = 'BOOLEAN', (hour::VARCHAR = 'true')::DOUBLE, NULL),
                TRY_CAST(regexp_extract(json_text(hour), '^[+-]?[0-9]+$') AS DOUBLE)) AS hour_number
    FROM picked
), parsed AS (
    SELECT *, [if(text = trim(text), time_text(text), NULL)
         FOR text IN [begin_text, end_text, start_text, instant_text]] AS times,
           if(length(date_text) = 10, time_text(date_text), NULL) AS midnight, trunc(finite(hour_number)) AS hh,
           midnight + to_hours(if(hh BETWEEN 0 AND 23, hh, NULL)::INT) AS hour_start
    FROM texts
)
SELECT file_id, feature_no,
       CASE WHEN coalesce(times[1], times[2]) IS NOT NULL THEN 1 WHEN times[3] IS NOT NULL THEN 2
            WHEN times[4] IS NOT NULL THEN 3 WHEN date IS NULL THEN 6 WHEN hh IS NOT NULL THEN 4 ELSE 5 END AS rule_no,
       [times[1], times[3], times[4], hour_start, midnight][rule_no] AS begin_at,
       [times[2], NULL, times[4], hour_start + INTERVAL 3599 SECOND,
            midnight + INTERVAL 86399 SECOND][rule_no] AS end_at
FROM parsed
