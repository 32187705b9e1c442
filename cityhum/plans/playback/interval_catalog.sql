-- The timeline's frames as ISO text.
SELECT frame_no, strftime(begin_at, '%Y-%m-%dT%H:%M:%S') AS begin_iso, strftime(end_at, '%Y-%m-%dT%H:%M:%S') AS end_iso
FROM frames
