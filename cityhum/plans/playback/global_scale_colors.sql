-- Every total's colour on the all-time scale of relative speed.
SELECT * EXCLUDE (low, high), unnest(ramp(intensity))
FROM (SELECT road_id, begin_at, end_at, speed_relative, min(speed_relative) OVER () AS low,
             max(speed_relative) OVER () AS high,
             if(high > low, (speed_relative - low) / (high - low + 1e-9), NULL) AS intensity
      FROM totals)
