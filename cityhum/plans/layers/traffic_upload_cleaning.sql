-- The uploads typed, with their flow and the number of values that could not be read.
SELECT typed.*, typed.speed * flow AS speed_flow, begin_at IS NOT NULL AND end_at IS NOT NULL AS dated,
       (list_count([begin_text, end_text, raw.entered, raw.exited, raw.speed, raw.speed_relative])
        - list_count([begin_at, end_at])
        - list_count([typed.entered, typed.exited, typed.speed, typed.speed_relative]))::INT AS bad_values
FROM upload_rows AS typed JOIN traffic_uploads AS raw USING (row_no)
