-- Every frame's totals, their range and their colours.
SELECT * EXCLUDE (position), unnest(ramp(position))
FROM (SELECT frame_no, road_id, total.begin_at, total.end_at, vehicles,
             min(vehicles) OVER (PARTITION BY frame_no) AS min_value,
             max(vehicles) OVER (PARTITION BY frame_no) AS max_value,
             if(max_value > min_value, (vehicles - min_value) / (max_value - min_value + 1e-9), NULL) AS position
      FROM frames AS frame JOIN totals AS total ON total.end_at >= frame.begin_at AND total.begin_at <= frame.end_at)
