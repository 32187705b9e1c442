-- Aggregate: the energy mean of levels whose durations are in the column `seconds`.
10 * log10(sum(seconds * pow(10, $value / 10)) / sum(seconds) FILTER ($value IS NOT NULL))
