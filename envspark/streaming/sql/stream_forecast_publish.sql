SELECT * FROM {{forecast_etl_run}}
QUALIFY run_at = max(run_at) OVER (PARTITION BY location_id)
