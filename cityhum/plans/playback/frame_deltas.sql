-- The roads whose vehicles differ from the step before.
SELECT road_id, step_at,
       CASE WHEN previous_vehicles IS NULL THEN 'added'
            WHEN vehicles IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       vehicles, previous_vehicles
FROM (SELECT road_id, begin_at AS step_at, vehicles FROM regular_totals)
FULL JOIN (SELECT road_id, end_at AS step_at, vehicles AS previous_vehicles FROM regular_totals)
     USING (road_id, step_at)
WHERE vehicles IS DISTINCT FROM previous_vehicles AND step_at <= (SELECT max(begin_at) FROM regular_totals)
