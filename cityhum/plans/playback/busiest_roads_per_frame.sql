-- The first ten places of every step, and each road's place one step earlier.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY begin_at ORDER BY vehicles DESC, road_id) AS place FROM regular_totals
)
SELECT now.begin_at, now.place::INT AS place_no, now.road_id, now.vehicles, now.speed, before.place AS previous_place
FROM placed AS now LEFT JOIN placed AS before ON before.road_id = now.road_id AND before.end_at = now.begin_at
WHERE now.place <= 10
