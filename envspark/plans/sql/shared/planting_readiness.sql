-- An expression: planting readiness, null if an input is.
CASE WHEN soil_temperature_0cm + precipitation_probability + wind_speed_10m
          + soil_moisture_0_to_1cm IS NOT NULL
THEN least(100, greatest(0,
    (least(80, greatest(50, soil_temperature_0cm)) - 50) / 30 * 40
    + (1 - precipitation_probability / 100) * 20
    + least(1, greatest(0, 1 - wind_speed_10m / 20)) * 20
    + (1 - least(0.5, greatest(0, soil_moisture_0_to_1cm)) / 0.5) * 20))
END
