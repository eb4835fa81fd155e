WITH pairs AS (
    SELECT location_id, valid_at, w.date, w.run_at AS weather_run_at, a.run_at AS air_run_at,
           w.* EXCLUDE (location_id, run_at, valid_at, date),
           a.* EXCLUDE (location_id, run_at, valid_at, date)
    FROM {{current_weather}} w JOIN {{current_air}} a USING (location_id, valid_at)
)
SELECT * FROM {{scored_pairs}}
