-- The rows, intervals and time bounds of each traffic feed.
SELECT feed, count(times) AS raw_rows, count(DISTINCT times) AS raw_intervals,
       count(DISTINCT times) FILTER (list_count(times) = 2) AS complete_intervals,
       min(times[1]) AS min_begin, max(times[2]) AS max_end
FROM unnest(['traffic_counts', 'traffic_uploads']) AS feeds(feed)
LEFT JOIN (SELECT if(row_no IS NULL, 'traffic_counts', 'traffic_uploads') AS feed, [begin_at, end_at] AS times
           FROM all_traffic_rows) USING (feed)
GROUP BY feed
