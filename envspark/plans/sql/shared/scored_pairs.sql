-- The rows of `pairs`, which the enclosing query defines, with scores and flags.
SELECT *,
       (wind_speed_10m > 15 IS TRUE)::INT AS high_wind_flag,
       (precipitation_probability > 50 IS TRUE)::INT AS rain_expected_flag,
       (soil_moisture_0_to_1cm > 0.35 IS TRUE)::INT AS soil_too_wet_flag,
       (us_aqi > 100 IS TRUE)::INT AS poor_air_quality_flag,
       ({{pollen_mean}} > 150)::INT AS high_pollen_flag,
       (temperature_2m >= 85 IS TRUE)::INT AS heat_stress_flag,
       (allergy_risk >= 60 IS TRUE)::INT AS respiratory_risk_flag,
       ((planting_readiness >= 65 AND allergy_risk <= 40 AND rain_expected_flag = 0
         AND high_wind_flag = 0 AND poor_air_quality_flag = 0) IS TRUE)::INT AS best_overall_day_flag
FROM (
    SELECT *, {{planting_readiness}} AS planting_readiness, {{allergy_risk}} AS allergy_risk
    FROM pairs
)
