SELECT time_bucket(INTERVAL 6 HOURS, run_at) - to_hours(earlier) AS period_start,
       count(*) AS row_count,
       sum(7 - list_count([temperature_2m, relative_humidity_2m,
                           precipitation_probability, precipitation, wind_speed_10m,
                           soil_temperature_0cm, soil_moisture_0_to_1cm]))::BIGINT AS missing_cells,
       sum(COLUMNS('(.*)_flag$'))::BIGINT AS '\1_rows'
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM {{weather_flag_rows}})
GROUP BY ALL
