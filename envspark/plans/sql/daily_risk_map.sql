SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, date::DATE AS local_day,
       count(DISTINCT location_id) AS site_count, count(*) AS hour_count,
       avg(planting_readiness) AS avg_planting_readiness, avg(allergy_risk) AS avg_allergy_risk,
       count(DISTINCT location_id) FILTER (respiratory_risk_flag = 1 OR poor_air_quality_flag = 1)
           AS sites_at_risk
FROM {{current_conditions}} JOIN locations USING (location_id)
WHERE NOT isnan(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
