-- A number, or null if it is NaN or infinite.
CASE WHEN isfinite($value) THEN $value END
