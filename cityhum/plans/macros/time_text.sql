-- ISO 8601 text as a UTC time without a zone, else null.
CASE WHEN regexp_full_match($value, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?'
                                    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)? *')
     THEN TRY_CAST(regexp_replace(trim($value), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - coalesce(TRY_CAST(ltrim(regexp_extract(trim($value), '[+-]\d\d:\d\d$'), '+') AS INTERVAL), INTERVAL 0 HOUR)
END
