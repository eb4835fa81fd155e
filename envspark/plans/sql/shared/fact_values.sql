-- The fact table without `fact_id`, whose assignment is open.
SELECT datetime_id, env_id, run_at, temperature_2m, wind_speed_10m, precipitation_probability,
       soil_temperature_0cm, soil_moisture_0_to_1cm, pm2_5 AS pm25, ozone,
       try_cast(us_aqi AS INT) AS us_aqi,
       grass_pollen, ragweed_pollen, birch_pollen, alder_pollen, mugwort_pollen, olive_pollen,
       planting_readiness, allergy_risk, COLUMNS('_flag$') = 1
FROM {{hourly_scores_and_flags}}
JOIN {{star_dim_location}} USING (location_id)
JOIN {{star_dim_datetime}} ON timestamp_local = date
