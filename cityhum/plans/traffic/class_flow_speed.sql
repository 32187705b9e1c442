-- Flow, speed and share of every class in every total.
SELECT raw.road_id, raw.begin_at, raw.end_at, vclass, coalesce(sum(flow), 0) AS class_flow,
       coalesce(sum(raw.speed * flow), 0) / nullif(class_flow, 0) AS class_speed,
       if(vehicles > 0, class_flow / vehicles, NULL) AS flow_share
FROM dated_rows AS raw
JOIN totals AS total ON raw.road_id IS NOT DISTINCT FROM total.road_id AND raw.begin_at = total.begin_at
     AND raw.end_at = total.end_at
WHERE vclass IS NOT NULL
GROUP BY raw.road_id, raw.begin_at, raw.end_at, vclass, vehicles
