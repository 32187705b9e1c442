-- The status and time span of every stored layer.
SELECT file_id, status, count(feature_no) AS n_features, count(coalesce(begin_at, end_at)) AS timed_features,
       min(begin_at) AS min_begin, max(end_at) AS max_end
FROM layer_status LEFT JOIN timed_features USING (file_id)
GROUP BY file_id, status
