WITH pairs AS {{merge_feeds_local_hour}}
SELECT * FROM {{cleaned_pairs}}
