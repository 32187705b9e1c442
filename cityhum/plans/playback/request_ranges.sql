-- For every request, the number of totals in its window and the range of its variable.
WITH asked AS (
    SELECT request_id, coalesce(time_text(start_text), '-infinity') AS start,
           coalesce(time_text(end_text), 'infinity') AS stop,
           coalesce(var_name, 'vehicles') AS shown, scope_name
    FROM map_requests
), per_interval AS (
    SELECT var_name, begin_at, end_at, count(*) AS n, min(value) AS low, max(value) AS high
    FROM variable_values GROUP BY ALL
)
SELECT request_id, coalesce(sum(n) FILTER (var_name = 'vehicles' AND touches), 0)::BIGINT AS feature_count,
       min(low) FILTER (var_name = shown AND (touches OR scope_name = 'global')) AS min_value,
       max(high) FILTER (var_name = shown AND (touches OR scope_name = 'global')) AS max_value
FROM (SELECT *, end_at >= start AND begin_at <= stop AS touches
      FROM asked LEFT JOIN per_interval ON var_name IN ('vehicles', shown))
GROUP BY request_id
