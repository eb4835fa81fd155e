WITH runs AS (
    SELECT location_id, count(*) FILTER (status = 'ok') AS usable_runs,
           count(*) FILTER (status <> 'ok') AS quarantined_runs
    FROM {{response_validation}}
    WHERE feed = 'air'
    GROUP BY location_id
)
SELECT runs.*, count(valid_at) AS hour_rows,
       min(valid_at) AS first_valid_at, max(valid_at) AS last_valid_at
FROM runs LEFT JOIN {{extract_air_feed}} USING (location_id)
GROUP BY ALL
