WITH centred AS (
    SELECT *, median(value) OVER alike AS median_value, count(*) OVER alike AS size
    FROM {{archived_values}}
    WHERE variable IN ('temperature_2m', 'wind_speed_10m', 'soil_temperature_0cm')
      AND value IS NOT NULL
    WINDOW alike AS (PARTITION BY location_id, hour(date), variable)
)
SELECT location_id, run_at, valid_at, variable, value AS measure_value, median_value,
       median(abs(value - median_value)) OVER (PARTITION BY location_id, hour(date), variable) AS mad
FROM centred
WHERE size >= 20
QUALIFY mad > 0 AND round(abs(value - median_value), 6) > round(6 * mad, 6)
