WITH verdicts AS (
    SELECT *, lead(run_at) OVER newest_first AS previous_run_at,
           lead(us_aqi) OVER newest_first AS previous_us_aqi
    FROM (SELECT DISTINCT * FROM {{air_rows}} WHERE us_aqi IS NOT NULL)
    WINDOW newest_first AS (PARTITION BY location_id, valid_at ORDER BY run_at DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT location_id, valid_at,
       CASE WHEN us_aqi <= 100 THEN 'cleared' WHEN previous_us_aqi > 100 THEN 'continuing'
            ELSE 'raised' END AS alert,
       run_at, us_aqi, previous_run_at, previous_us_aqi
FROM verdicts
WHERE us_aqi > 100 OR previous_us_aqi > 100
