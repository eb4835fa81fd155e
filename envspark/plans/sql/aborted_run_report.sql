SELECT location_id, run_at,
       coalesce(max(status) FILTER (feed = 'weather'), 'absent') AS weather_status,
       coalesce(max(status) FILTER (feed = 'air'), 'absent') AS air_status
FROM {{response_validation}}
GROUP BY ALL
HAVING count(*) FILTER (status = 'ok') < 2
