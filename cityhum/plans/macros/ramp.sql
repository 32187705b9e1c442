-- The colour of a position from 0 to 1 on the green-yellow-red ramp; grey for null.
CASE WHEN $value IS NULL THEN {red: 200, green: 200, blue: 200, alpha: 120}
     WHEN $value < 0.5 THEN {red: floor(510 * $value + 0.5)::INT, green: 255, blue: 0, alpha: 220}
     ELSE {red: 255, green: floor(510 * (1 - $value) + 0.5)::INT, blue: 0, alpha: 220} END
