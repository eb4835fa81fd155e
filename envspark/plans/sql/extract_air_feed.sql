WITH packed AS (
    SELECT DISTINCT location_id, run_at, timezone, step_count, hourly.*
    FROM air_responses JOIN {{response_validation}} USING (location_id, run_at)
    WHERE feed = 'air' AND status = 'ok'
)
SELECT * FROM {{unpacked_steps}}
