SELECT location_id,
       CASE highest WHEN us_aqi_pm2_5 THEN 'pm2_5' WHEN us_aqi_pm10 THEN 'pm10'
            WHEN us_aqi_nitrogen_dioxide THEN 'nitrogen_dioxide'
            WHEN us_aqi_carbon_monoxide THEN 'carbon_monoxide' WHEN us_aqi_ozone THEN 'ozone'
            WHEN us_aqi_sulphur_dioxide THEN 'sulphur_dioxide' ELSE 'unknown' END AS pollutant,
       count(*) AS hour_count, count(*) FILTER (us_aqi > 100) AS poor_air_hours,
       max(highest) AS peak_sub_index, count(*) FILTER (us_aqi <> highest) AS mismatch_hours
FROM (SELECT *, greatest(*COLUMNS('^us_aqi_')) AS highest FROM {{current_air}})
GROUP BY ALL
