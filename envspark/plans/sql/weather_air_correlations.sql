WITH newest AS (
    SELECT * FROM {{archived_values}}
    QUALIFY run_at = max(run_at) OVER (PARTITION BY feed, location_id, valid_at)
),
found AS (
    SELECT w.variable AS weather_variable, a.variable AS air_variable, count(*) AS pairs,
           CASE WHEN min(w.value) < max(w.value) AND min(a.value) < max(a.value)
                THEN corr(w.value, a.value) END AS correlation
    FROM newest w JOIN newest a USING (location_id, valid_at)
    WHERE w.feed = 'weather' AND a.feed = 'air' AND w.value IS NOT NULL AND a.value IS NOT NULL
    GROUP BY ALL
),
every_pair AS (
    SELECT *, unnest(['pm10', 'pm2_5', 'carbon_monoxide', 'ozone', 'nitrogen_dioxide',
                      'sulphur_dioxide', 'us_aqi', 'us_aqi_pm2_5', 'us_aqi_pm10',
                      'us_aqi_nitrogen_dioxide', 'us_aqi_carbon_monoxide',
                      'us_aqi_ozone', 'us_aqi_sulphur_dioxide', 'grass_pollen',
                      'ragweed_pollen', 'olive_pollen', 'mugwort_pollen', 'birch_pollen',
                      'alder_pollen']) AS air_variable
    FROM (SELECT unnest(['temperature_2m', 'relative_humidity_2m',
                         'precipitation_probability', 'precipitation', 'wind_speed_10m',
                         'soil_temperature_0cm', 'soil_moisture_0_to_1cm']) AS weather_variable)
)
SELECT weather_variable, air_variable, coalesce(pairs, 0) AS pair_count, correlation
FROM every_pair LEFT JOIN found USING (weather_variable, air_variable)
