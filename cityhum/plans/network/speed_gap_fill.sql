-- Every line's daily relative speed, spread hop by hop from the measured lines.
WITH RECURSIVE filled(road_id, begin_day, speed_relative, hops) USING KEY (road_id, begin_day) AS (
    SELECT road_id, begin_at::DATE, vehicle_weighted(speed_relative), 0
    FROM regular_totals WHERE speed_relative IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT other_id, donor.begin_day, avg(donor.speed_relative), donor.hops + 1
    FROM filled AS donor
    JOIN meetings USING (road_id)
    ANTI JOIN recurring.filled AS known ON known.road_id = other_id AND known.begin_day = donor.begin_day
    GROUP BY ALL
)
SELECT road_id, begin_day, speed_relative, hops
FROM (SELECT road_id, begin_day FROM lines, (SELECT DISTINCT begin_at::DATE AS begin_day FROM regular_totals))
LEFT JOIN filled USING (road_id, begin_day)
