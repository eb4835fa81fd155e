-- Both feeds' responses, with their measure lists gathered in one list.
SELECT 'weather' AS feed, * EXCLUDE (hourly), hourly IS NOT NULL AS has_body,
       hourly.time_start, hourly.time_end, hourly.interval_seconds,
       [hourly.temperature_2m, hourly.relative_humidity_2m,
        hourly.precipitation_probability, hourly.precipitation, hourly.wind_speed_10m,
        hourly.soil_temperature_0cm, hourly.soil_moisture_0_to_1cm] AS lists
FROM weather_responses
UNION ALL
SELECT 'air', * EXCLUDE (hourly), hourly IS NOT NULL,
       hourly.time_start, hourly.time_end, hourly.interval_seconds,
       [hourly.pm10, hourly.pm2_5, hourly.carbon_monoxide, hourly.ozone,
        hourly.nitrogen_dioxide, hourly.sulphur_dioxide, hourly.us_aqi,
        hourly.us_aqi_pm2_5, hourly.us_aqi_pm10, hourly.us_aqi_nitrogen_dioxide,
        hourly.us_aqi_carbon_monoxide, hourly.us_aqi_ozone,
        hourly.us_aqi_sulphur_dioxide, hourly.grass_pollen, hourly.ragweed_pollen,
        hourly.olive_pollen, hourly.mugwort_pollen, hourly.birch_pollen,
        hourly.alder_pollen]
FROM air_responses
