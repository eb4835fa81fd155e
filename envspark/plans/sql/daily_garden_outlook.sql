SELECT location_id, date::DATE AS local_day, count(*) AS hour_count,
       min(temperature_2m) AS min_temperature, max(temperature_2m) AS max_temperature,
       sum(precipitation) AS total_precipitation, avg(planting_readiness) AS avg_planting_readiness,
       max(allergy_risk) AS max_allergy_risk, max(us_aqi) AS max_us_aqi,
       sum(COLUMNS('(.*)_flag$'))::BIGINT AS '\1_hours'
FROM {{current_conditions}}
GROUP BY ALL
