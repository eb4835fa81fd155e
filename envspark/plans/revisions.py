"""Jobs that measure forecast revisions between runs and errors against the final forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from envspark.functions.clock import DAY, interval
from envspark.functions.expressions import as_flag, name_at_index
from envspark.functions.scores import DEFAULT_RULES
from envspark.operators.cleaning import distinct_hours
from envspark.operators.latest import get_superseded_forecasts, label_rain_forecasts
from envspark.operators.reshape import unpivot_by_index, union_all
from envspark.operators.scoring import add_flags
from envspark.operators.series import add_nearest_non_null
from envspark.schemas import (
    FEEDS,
    RUN_KEYS,
    RUN_HOUR_KEYS,
    SITE_HOUR_KEYS,
    WEATHER,
    WEATHER_FLAGS,
    Feed,
)
from envspark.sinks.files import write_parquet
from envspark.sources.tables import read_hours, read_split_hours
from envspark.workspace import resolve_output_folder, write_scratch_table

NEAR_LEAD_HOURS = 72


def weather_flag_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of hourly weather flags, with a new version for each change."""
    # Only runs within the forecast horizon cover an hour, so partitioning by site-hour limits skew.
    hour_window = Window.partitionBy(*SITE_HOUR_KEYS)
    flags = struct(*WEATHER_FLAGS)
    is_changed = ~flags.eqNullSafe(lag(flags).over(hour_window.orderBy("run_at")))
    history_df = (
        distinct_hours(
            add_flags(read_split_hours(spark, data_dir, WEATHER), WEATHER_FLAGS)
        )
        .withColumn("is_changed", is_changed)
        .withColumn(
            "version_no",
            count_if("is_changed").over(hour_window.orderBy("run_at")).cast("int"),
        )
        .groupBy(*SITE_HOUR_KEYS, "version_no", *WEATHER_FLAGS)
        .agg(F.min("run_at").alias("known_from"), count("*").alias("run_count"))
        .withColumn(
            "known_until", lead("known_from").over(hour_window.orderBy("version_no"))
        )
        .select(
            *SITE_HOUR_KEYS,
            "version_no",
            *WEATHER_FLAGS,
            "known_from",
            "known_until",
            "run_count",
        )
    )
    return write_parquet(
        history_df, resolve_output_folder(spark, output_dir), "weather_flag_history"
    )


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's day-ahead planting readiness with its current value."""
    run_at = col("run_at")
    day_ahead_run_at = when(run_at <= col("valid_at") - interval(DAY), run_at)
    readiness_change = col("current_readiness") - col("ahead_readiness")
    return (
        read_hours(spark, data_dir, WEATHER)
        .withColumn("readiness", DEFAULT_RULES.planting_readiness())
        .groupBy(*SITE_HOUR_KEYS)
        .agg(
            F.max(run_at).alias("current_run_at"),
            max_by("readiness", run_at).alias("current_readiness"),
            F.max(day_ahead_run_at).alias("ahead_run_at"),
            max_by("readiness", day_ahead_run_at).alias("ahead_readiness"),
        )
        .withColumn("readiness_change", F.round(readiness_change, 6))
    )


def run_to_run_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each run changed the site's previous weather forecast."""
    rain_flag = as_flag(DEFAULT_RULES.raises("rain_expected_flag")).alias("rain")
    weather_df = read_split_hours(spark, data_dir, WEATHER).select(
        *RUN_HOUR_KEYS, "temperature_2m", rain_flag
    )
    hourly_df = write_scratch_table(distinct_hours(weather_df))
    run_pairs_df = add_nearest_non_null(
        hourly_df.select(*RUN_KEYS).distinct(),
        time="run_at",
        values={"previous_run_at": col("run_at")},
        include_own=False,
        block=DAY,
    ).filter(isnotnull("previous_run_at"))
    previous_df = hourly_df.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("run_at", "temperature_2m", "rain")}
    )
    abs_temperature_change = F.abs(
        col("temperature_2m") - col("previous_temperature_2m")
    )
    return (
        hourly_df.join(run_pairs_df, RUN_KEYS)
        .join(previous_df, [*SITE_HOUR_KEYS, "previous_run_at"], "left")
        .groupBy(*RUN_KEYS, "previous_run_at")
        .agg(
            count("previous_rain").alias("shared_hours"),
            count_if(isnull("previous_rain")).alias("new_hours"),
            avg(abs_temperature_change).alias("mean_abs_temperature_change"),
            F.max(abs_temperature_change).alias("max_abs_temperature_change"),
            count_if(col("rain") != col("previous_rain")).alias("rain_flips"),
        )
    )


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE against the final forecast, by variable and lead day."""
    return union_all(
        _compute_forecast_drift(read_split_hours(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def _compute_forecast_drift(hourly_df: DataFrame, feed: Feed) -> DataFrame:
    lead_day = floor(col("lead_hours") / 24).cast("int")
    superseded_df = get_superseded_forecasts(hourly_df, feed.measures).withColumn(
        "lead_day", lead_day
    )
    error_cols = [col(measure) - col(f"final_{measure}") for measure in feed.measures]
    error = col("error")
    return (
        unpivot_by_index(superseded_df, ["lead_day"], error_cols, value="error")
        .groupBy(col("place").alias("variable"), "lead_day")
        .agg(
            count("*").alias("pair_count"),
            F.round(avg(error), 9).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
        .withColumn("variable", name_at_index(feed.measures, "variable"))
    )


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration of earlier rain probabilities against rain in the final forecast."""
    lead_band = when(col("lead_hours") < NEAR_LEAD_HOURS, "near").otherwise("far")
    return (
        label_rain_forecasts(read_split_hours(spark, data_dir, WEATHER))
        .groupBy(lead_band.alias("lead_band"), _probability_bin().alias("bin_start"))
        .agg(
            count("*").alias("forecast_count"),
            avg("raw_probability").alias("mean_probability"),
            avg("label").alias("wet_share"),
            avg((col("raw_probability") - col("label")) ** 2).alias("brier_score"),
        )
    )


def _probability_bin() -> Column:
    """Return the lower bound of the ten-point probability bin; 100% falls in the last bin."""
    return least((col("precipitation_probability") / 10).cast("int") * 10, lit(90))
