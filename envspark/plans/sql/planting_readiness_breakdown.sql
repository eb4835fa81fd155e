WITH terms AS (
    SELECT location_id, valid_at, date,
           CASE WHEN soil_temperature_0cm IS NOT NULL
                THEN (least(80, greatest(50, soil_temperature_0cm)) - 50) / 30 * 40
           END AS soil_warmth_points,
           (1 - precipitation_probability / 100) * 20 AS rain_points,
           CASE WHEN wind_speed_10m IS NOT NULL
                THEN least(1, greatest(0, 1 - wind_speed_10m / 20)) * 20 END AS wind_points,
           CASE WHEN soil_moisture_0_to_1cm IS NOT NULL
                THEN (1 - least(0.5, greatest(0, soil_moisture_0_to_1cm)) / 0.5) * 20
           END AS soil_moisture_points,
           {{planting_readiness}} AS planting_readiness,
           [round(40 - soil_warmth_points, 6), round(20 - rain_points, 6),
            round(20 - wind_points, 6), round(20 - soil_moisture_points, 6)] AS shortfalls
    FROM {{current_weather}}
)
SELECT * EXCLUDE (shortfalls),
       CASE WHEN planting_readiness IS NOT NULL THEN
           ['soil_warmth', 'rain', 'wind', 'soil_moisture'][list_position(shortfalls, list_max(shortfalls))]
       END AS limiting_factor
FROM terms
