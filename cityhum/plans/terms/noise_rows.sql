-- The raw readings with their times in UTC and missing levels as null.
SELECT row_no, pk, time_text(begin_text) AS begin_at, time_text(end_text) AS end_at,
       finite(lden) AS lden, finite(laeq) AS laeq
FROM noise_readings
