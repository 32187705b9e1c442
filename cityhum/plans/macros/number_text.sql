-- Plain decimal text as a finite number, else null.
CASE WHEN regexp_full_match($value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(TRY_CAST($value AS DOUBLE))
     THEN TRY_CAST($value AS DOUBLE) END
