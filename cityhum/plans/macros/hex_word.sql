-- The hex digits of a field, most significant byte first.
-- The given text starts with 1 if they are little-endian, else 0.
if($value LIKE '1%', regexp_replace(reverse(substr($value, 2)), '(.)(.)', '\2\1', 'g'), substr($value, 2))
