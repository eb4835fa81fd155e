SELECT IF(lead_hours < 72, 'near', 'far') AS lead_band,
       least(floor(precipitation_probability / 10) * 10, 90)::INT AS bin_start,
       count(*) AS forecast_count, avg(precipitation_probability / 100) AS mean_probability,
       avg((final_precipitation > 0)::INT) AS wet_share,
       avg((precipitation_probability / 100 - (final_precipitation > 0)::INT) ^ 2) AS brier_score
FROM {{early_weather}}
WHERE precipitation_probability BETWEEN 0 AND 100 AND final_precipitation IS NOT NULL
GROUP BY ALL
