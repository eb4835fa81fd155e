SELECT location_id, run_at, valid_at, variable, value AS measure_value,
       CASE WHEN value < min_value AND NOT isnan(min_value) THEN 'low'
            WHEN value > max_value THEN 'high' END AS side,
       IF(side = 'low', min_value, max_value) AS limit_value
FROM {{archived_values}} JOIN variable_catalog USING (variable)
WHERE side IS NOT NULL
