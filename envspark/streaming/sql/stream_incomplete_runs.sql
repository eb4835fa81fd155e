WITH arrivals AS (
    SELECT DISTINCT feed, location_id, run_at, date_sub('second', run_at, landed_at) AS delay,
           CASE WHEN error IS NOT NULL OR NOT has_body THEN 'failed'
                WHEN landed_at > run_at + INTERVAL 1 HOUR THEN 'late' ELSE 'ok' END AS state
    FROM {{all_responses}}
)
SELECT location_id, run_at,
       coalesce(w.state, 'absent') AS weather_state, coalesce(a.state, 'absent') AS air_state,
       w.delay AS weather_delay_seconds, a.delay AS air_delay_seconds,
       list_has_any([weather_state, air_state], ['absent', 'failed']) AS is_aborted
FROM (SELECT * FROM arrivals WHERE feed = 'weather') w
FULL JOIN (SELECT * FROM arrivals WHERE feed = 'air') a USING (location_id, run_at)
WHERE NOT (weather_state = 'ok' AND air_state = 'ok')
