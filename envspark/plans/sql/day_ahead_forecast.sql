WITH newest AS (
    SELECT location_id, valid_at, run_at AS current_run_at,
           {{planting_readiness}} AS current_readiness
    FROM {{current_weather}}
),
ahead AS (
    SELECT location_id, valid_at, run_at AS ahead_run_at, {{planting_readiness}} AS ahead_readiness
    FROM {{weather_rows}}
    WHERE run_at + INTERVAL 24 HOURS <= valid_at
    QUALIFY row_number() OVER (PARTITION BY location_id, valid_at ORDER BY run_at DESC) = 1
)
SELECT *, round(current_readiness - ahead_readiness, 6) AS readiness_change
FROM newest LEFT JOIN ahead USING (location_id, valid_at)
