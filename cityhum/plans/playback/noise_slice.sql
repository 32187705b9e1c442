-- The current readings that touch the default window, coloured by their level.
SELECT pk::VARCHAR AS pk, shown.* EXCLUDE (pk), unnest(ramp(intensity)), height, pop
FROM (SELECT pk, begin_at, end_at, row_no, lden, laeq, min(laeq) OVER () AS min_value, max(laeq) OVER () AS max_value,
             if(max_value > min_value, (laeq - min_value) / (max_value - min_value + 1e-9), NULL) AS intensity
      FROM current_readings
      WHERE end_at >= '2026-05-12 08:00:00' AND begin_at <= '2026-05-12 09:00:00') AS shown
LEFT JOIN current_buildings USING (pk)
