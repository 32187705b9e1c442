-- Every stored feature's begin and end.
SELECT * FROM timed_features
