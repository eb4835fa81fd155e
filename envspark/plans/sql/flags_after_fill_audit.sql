WITH verdicts AS (
    SELECT unnest(range(1, 9)) AS flag_no, unnest(published) AS published,
           unnest([wind, rain, soil_moisture_0_to_1cm > 0.35, poor, {{pollen_mean}} > 150,
                   temperature_2m >= 85, allergy_risk >= 60,
                   planting_readiness >= 65 AND allergy_risk <= 40 AND NOT (wind OR rain OR poor)
           ]) IS TRUE AS holds
    FROM (SELECT *, [*COLUMNS('_flag$')] AS published, wind_speed_10m > 15 IS TRUE AS wind,
                 precipitation_probability > 50 IS TRUE AS rain, us_aqi > 100 IS TRUE AS poor
          FROM {{transform_clean_hours}})
)
SELECT flag_name, count(published) AS row_count, count(*) FILTER (published = 1) AS published_rows,
       count(*) FILTER (published = 0 AND holds) AS missed_rows,
       count(*) FILTER (published = 1 AND NOT holds) AS withdrawn_rows
FROM (SELECT unnest(range(1, 9)) AS flag_no,
             unnest(['high_wind_flag', 'rain_expected_flag', 'soil_too_wet_flag',
                     'poor_air_quality_flag', 'high_pollen_flag', 'heat_stress_flag',
                     'respiratory_risk_flag', 'best_overall_day_flag']) AS flag_name)
LEFT JOIN verdicts USING (flag_no)
GROUP BY flag_name
