-- Every weather row with the four flags that need no air data.
SELECT *,
       (wind_speed_10m > 15 IS TRUE)::INT AS high_wind_flag,
       (precipitation_probability > 50 IS TRUE)::INT AS rain_expected_flag,
       (soil_moisture_0_to_1cm > 0.35 IS TRUE)::INT AS soil_too_wet_flag,
       (temperature_2m >= 85 IS TRUE)::INT AS heat_stress_flag
FROM {{weather_rows}}
