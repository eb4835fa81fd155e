-- Each distinct archive row's air index, once under its month and once under 'all'.
SELECT location_id, unnest([strftime(date, '%Y-%m'), 'all']) AS period, us_aqi AS value
FROM (SELECT DISTINCT * FROM {{air_rows}})
