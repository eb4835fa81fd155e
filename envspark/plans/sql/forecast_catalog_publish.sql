SELECT location_id, run_at, count(*) AS row_count,
       avg(temperature_2m) AS avg_temperature, avg(us_aqi) AS avg_us_aqi,
       sum(best_overall_day_flag)::BIGINT AS best_overall_hours,
       sum(high_pollen_flag)::BIGINT AS high_pollen_hours
FROM {{forecast_etl_run}}
GROUP BY location_id, run_at
QUALIFY run_at = max(run_at) OVER (PARTITION BY location_id)
