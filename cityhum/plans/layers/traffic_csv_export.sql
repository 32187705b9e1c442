-- The raw traffic as it comes back from CSV: unchanged, except that NaN and empty text are null.
SELECT nullif(road_id, '') AS road_id, begin_at, end_at, nullif(vclass, '') AS vclass,
       if(isnan(entered), NULL, entered) AS entered, if(isnan(exited), NULL, exited) AS exited,
       if(isnan(speed), NULL, speed) AS speed, if(isnan(speed_relative), NULL, speed_relative) AS speed_relative
FROM traffic_counts
