WITH pairs AS (SELECT * EXCLUDE (weather_entry, air_entry) FROM {{replayed_pairs}})
SELECT * FROM {{cleaned_pairs}}
