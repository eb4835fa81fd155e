SELECT coalesce(planting_readiness < 65, true) AS low_readiness,
       coalesce(allergy_risk > 40, true) AS high_allergy,
       rain_expected_flag = 1 AS rain, high_wind_flag = 1 AS wind,
       poor_air_quality_flag = 1 AS poor_air,
       count(*) AS hour_count, count(DISTINCT location_id) AS site_count,
       count(*) - count(planting_readiness + allergy_risk) AS unscored_hours,
       count(*) / sum(count(*)) OVER () AS hour_share
FROM {{current_conditions}}
GROUP BY 1, 2, 3, 4, 5
