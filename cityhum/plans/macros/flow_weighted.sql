-- Aggregate over raw rows: the mean weighted by flow, in which a missing value keeps its weight.
CASE WHEN sum(flow) > 0 THEN coalesce(sum($value * flow), 0) / sum(flow) END
