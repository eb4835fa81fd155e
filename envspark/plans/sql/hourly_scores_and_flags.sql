WITH pairs AS {{merge_feeds_local_hour}}
SELECT * EXCLUDE (weather_valid_at, air_valid_at) FROM {{scored_pairs}}
