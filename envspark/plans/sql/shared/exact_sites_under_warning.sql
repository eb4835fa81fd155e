-- The exact number of rows and sites under each weather flag, per day and per week.
WITH raised AS (
    SELECT location_id, date, unnest([
        if(wind_speed_10m > 15, 'high_wind', NULL),
        if(precipitation_probability > 50, 'rain_expected', NULL),
        if(soil_moisture_0_to_1cm > 0.35, 'soil_too_wet', NULL),
        if(temperature_2m >= 85, 'heat_stress', NULL)
    ]) AS flag_name
    FROM {{weather_rows}}
)
SELECT flag_name, level, date_trunc(level, date)::DATE AS period_start,
       count(*) AS flagged_rows, count(DISTINCT location_id) AS site_estimate
FROM (SELECT *, unnest(['day', 'week']) AS level FROM raised WHERE flag_name IS NOT NULL)
GROUP BY ALL
