-- The newest air row per site and instant.
SELECT * FROM {{air_rows}}
QUALIFY row_number() OVER (PARTITION BY location_id, valid_at ORDER BY run_at DESC) = 1
