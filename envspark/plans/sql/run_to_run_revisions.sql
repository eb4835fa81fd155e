WITH hours AS (SELECT DISTINCT * FROM {{weather_flag_rows}}),
runs AS (
    SELECT *, lag(run_at) OVER (PARTITION BY location_id ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT location_id, run_at FROM weather_hours)
    QUALIFY previous_run_at IS NOT NULL
)
SELECT r.*, count(p.valid_at) AS shared_hours, count(*) - count(p.valid_at) AS new_hours,
       avg(abs(h.temperature_2m - p.temperature_2m)) AS mean_abs_temperature_change,
       max(abs(h.temperature_2m - p.temperature_2m)) AS max_abs_temperature_change,
       count(*) FILTER (h.rain_expected_flag <> p.rain_expected_flag) AS rain_flips
FROM runs r
JOIN hours h ON h.location_id = r.location_id AND h.run_at = r.run_at
LEFT JOIN hours p
    ON p.location_id = r.location_id AND p.run_at = r.previous_run_at AND p.valid_at = h.valid_at
GROUP BY ALL
