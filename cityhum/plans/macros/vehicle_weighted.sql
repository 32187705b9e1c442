-- Aggregate over totals: the mean of the non-null values weighted by vehicles.
sum($value * vehicles) / sum(vehicles) FILTER ($value IS NOT NULL)
