-- Distance and time travelled per day and class.
SELECT begin_at::DATE AS begin_day, vclass, coalesce(sum(flow * length_m / 1000), 0) AS vehicle_km,
       coalesce(sum(flow * length_m / speed / 3600) FILTER (speed > 0), 0) AS vehicle_hours,
       coalesce(sum(flow) FILTER (length_m IS NOT NULL), 0) AS located_flow,
       coalesce(sum(flow) FILTER (length_m IS NULL), 0) AS unlocated_flow
FROM dated_rows LEFT JOIN lines USING (road_id)
GROUP BY ALL
