-- The least travel time from every busy line to every line within two minutes.
WITH RECURSIVE timed AS MATERIALIZED (
    SELECT road_id, tail, head, mean_vehicles, length_m / if(pace > 0, pace, 8) AS seconds
    FROM lines
    LEFT JOIN (SELECT road_id, vehicle_weighted(speed) AS pace, avg(vehicles) AS mean_vehicles
               FROM regular_totals GROUP BY road_id) USING (road_id)
), best(origin_id, road_id, travel_seconds) USING KEY (origin_id, road_id) AS (
    SELECT road_id, road_id, seconds FROM timed WHERE mean_vehicles >= 30 AND seconds <= 120
    UNION ALL
    SELECT route.origin_id, onward.road_id, min(route.travel_seconds + onward.seconds) AS arrival
    FROM best AS route
    JOIN timed AS last ON last.road_id = route.road_id
    JOIN timed AS onward ON onward.tail = last.head
    LEFT JOIN recurring.best AS known ON known.origin_id = route.origin_id AND known.road_id = onward.road_id
    GROUP BY route.origin_id, onward.road_id
    HAVING arrival <= 120 AND arrival < coalesce(min(known.travel_seconds), 'infinity')
)
SELECT * FROM best
