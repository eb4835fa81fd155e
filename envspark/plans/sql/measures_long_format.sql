SELECT location_id, valid_at, variable, run_at, v.feed, value AS measure_value, unit
FROM {{archived_values}} v LEFT JOIN variable_catalog USING (variable)
QUALIFY run_at = max(run_at) OVER (PARTITION BY v.feed, location_id, valid_at) AND value IS NOT NULL
