-- The uploads with their text read as times and numbers, and each row's flow.
SELECT *, (entered + exited) / 2 AS flow
FROM (SELECT row_no, road_id, time_text(begin_text) AS begin_at, time_text(end_text) AS end_at, vclass,
             number_text(entered) AS entered, number_text(exited) AS exited,
             number_text(speed) AS speed, number_text(speed_relative) AS speed_relative
      FROM traffic_uploads)
