"""Every job by name. A job takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from envspark.models import clusters, forecasts
from envspark.plans import (
    air_health,
    audits,
    backfill,
    csv_staging,
    current,
    etl,
    extract,
    fetch,
    garden,
    json_staging,
    maintenance,
    payload_log,
    profiling,
    regional,
    revisions,
    sketches,
    star,
    star_reports,
    transform,
)
from envspark.streaming import hours, responses

Job = Callable[..., DataFrame]

_JOBS: list[Job] = [
    etl.forecast_etl_run,
    etl.forecast_catalog_publish,
    etl.forecast_database_load,
    etl.aborted_run_report,
    fetch.live_feed_fetch,
    fetch.live_forecast_run,
    extract.extract_weather_feed,
    extract.extract_air_feed,
    extract.response_validation,
    extract.request_window_trim,
    transform.transform_clean_hours,
    transform.merge_feeds_local_hour,
    transform.hourly_scores_and_flags,
    transform.drop_duplicate_hours,
    transform.fill_run_gaps,
    csv_staging.csv_header_normalize,
    csv_staging.csv_reject_report,
    csv_staging.csv_weather_read,
    csv_staging.csv_air_cleanup,
    csv_staging.csv_staged_export,
    payload_log.payload_log_load,
    payload_log.payload_site_audit,
    json_staging.json_weather_us_units,
    json_staging.json_forecast_replay,
    json_staging.staging_with_raw_json,
    json_staging.staging_raw_data_migration,
    json_staging.json_schema_drift,
    star.star_schema_load,
    star.star_load_validation,
    star.star_column_listing,
    star.star_database_load,
    star.star_dim_datetime,
    star.star_dim_location,
    star.staging_table_load,
    star.star_foreign_key_audit,
    star.star_incremental_load,
    star.star_catch_up,
    star_reports.star_calendar_rollup,
    star_reports.star_weekday_hour_profile,
    current.current_conditions,
    current.planting_readiness_breakdown,
    current.allergy_risk_breakdown,
    current.continuous_weather_series,
    current.measures_long_format,
    profiling.profile_merged_columns,
    profiling.profile_text_columns,
    profiling.null_count_report,
    profiling.duplicate_row_report,
    profiling.missing_value_spans,
    audits.feed_coverage_report,
    audits.clock_change_audit,
    audits.feed_freshness,
    audits.flags_after_fill_audit,
    audits.implausible_values,
    audits.weather_outliers,
    maintenance.current_forecast_upsert,
    maintenance.site_forecast_replace,
    maintenance.archive_retention,
    backfill.resumable_backfill,
    revisions.weather_flag_history,
    revisions.day_ahead_forecast,
    revisions.run_to_run_revisions,
    revisions.forecast_drift_by_lead,
    revisions.rain_probability_reliability,
    garden.daily_garden_outlook,
    garden.best_planting_windows,
    garden.best_days_per_site,
    garden.next_good_hour,
    garden.best_hour_blockers,
    garden.best_threshold_sensitivity,
    air_health.allergy_alert_episodes,
    air_health.worst_allergy_sites_daily,
    air_health.weekly_pollen_leaders,
    air_health.dominant_pollutant_hours,
    air_health.rolling_air_exposure,
    air_health.weather_air_correlations,
    regional.daily_risk_map,
    regional.nearest_site_pollen,
    regional.pollen_neighbour_spread,
    regional.poor_air_events,
    sketches.approx_measure_quantiles,
    sketches.approx_sites_under_warning,
    sketches.approx_monthly_aqi_percentiles,
    hours.stream_current_air_table,
    hours.stream_poor_air_alerts,
    hours.stream_merge_and_score,
    hours.stream_weather_quality_monitor,
    responses.stream_response_ingest,
    responses.stream_incomplete_runs,
    responses.stream_forecast_publish,
    forecasts.soil_temperature_model,
    forecasts.soil_gap_repair,
    forecasts.poor_air_model,
    forecasts.rain_probability_model,
    forecasts.temperature_bias_by_site,
    clusters.site_climate_clusters,
]

JOBS = {job.__name__: job for job in _JOBS}
