-- Each frame's neighbours and size, and the timeline's bounds.
SELECT frame_no, begin_at, end_at,
       lag(frame_no, 1, frame_no) OVER (ORDER BY frame_no) AS prev_no,
       lead(frame_no, 1, frame_no) OVER (ORDER BY frame_no) AS next_no,
       frame_no = max(frame_no) OVER () AS is_default, count(*) AS n_totals, sum(vehicles) AS vehicles,
       min(begin_at) OVER () AS min_begin, max(end_at) OVER () AS max_end
FROM frames JOIN totals USING (begin_at, end_at)
GROUP BY frame_no, begin_at, end_at
