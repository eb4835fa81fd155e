"""Approximate summaries in bounded memory, for archives too large to sort or rescan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from envspark.functions.clock import day_of, format_year_month, week_of
from envspark.functions.scores import DEFAULT_RULES
from envspark.operators.cleaning import distinct_hours
from envspark.operators.reshape import aggregate_columns, union_all
from envspark.schemas import AIR, FEEDS, WEATHER, WEATHER_FLAGS
from envspark.sinks.files import write_parquet
from envspark.sources.tables import read_hours, read_split_hours
from envspark.workspace import resolve_output_folder

# Sizes of KLL quantile sketches. At 99% confidence, their rank errors are 0.07% and 0.35%.
ARCHIVE_SKETCH_SIZE = 4000
MONTHLY_SKETCH_SIZE = 800

# A theta sketch is exact up to 2^14 sites and has a standard error of 0.8% above that. Unlike a
# HyperLogLog estimate, it depends only on the set of sites, not on input order or duplicates.
SITE_SKETCH_LOG_SIZE = 14


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all archived measures in one pass, with approximate quartiles and 99th percentile."""

    def build_aggregates(measure: str) -> list[Column]:
        return [
            count(measure).alias("value_count"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            kll_sketch_agg_double(measure, ARCHIVE_SKETCH_SIZE).alias("sketch"),
        ]

    summary_df = union_all(
        aggregate_columns(
            read_hours(spark, data_dir, feed),
            feed.measures,
            build_aggregates,
            label="variable",
        )
        for feed in FEEDS
    )
    return _extract_sketch_quantiles(
        summary_df, {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
    )


def approx_sites_under_warning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sites per weather flag by day and week, using stored daily sketches."""
    flag_cols = [
        DEFAULT_RULES.raises(flag).alias(flag.removesuffix("_flag"))
        for flag in WEATHER_FLAGS
    ]
    daily_df = (
        read_hours(spark, data_dir, WEATHER)
        .unpivot(
            ["location_id", day_of("date").alias("day")],
            flag_cols,
            "flag_name",
            "is_raised",
        )
        .filter("is_raised")
        .groupBy("flag_name", "day", "location_id")
        .count()
        .groupBy("flag_name", "day")
        .agg(
            F.sum("count").alias("flagged_rows"),
            theta_sketch_agg("location_id", SITE_SKETCH_LOG_SIZE).alias("sites"),
        )
    )
    stored_df = write_parquet(
        daily_df, resolve_output_folder(spark, output_dir), "daily_warning_sketches"
    )
    site_estimate = theta_sketch_estimate(
        theta_union_agg("sites", SITE_SKETCH_LOG_SIZE)
    )
    return (
        stored_df.withColumn("week", week_of("day"))
        .unpivot(
            ["flag_name", "flagged_rows", "sites"],
            ["day", "week"],
            "level",
            "period_start",
        )
        .groupBy("flag_name", "level", "period_start")
        .agg(
            F.sum("flagged_rows").alias("flagged_rows"),
            site_estimate.alias("site_estimate"),
        )
    )


def approx_monthly_aqi_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall AQI percentiles per site, using stored monthly sketches."""
    monthly_df = (
        distinct_hours(
            read_split_hours(spark, data_dir, AIR).filter(isnotnull("us_aqi"))
        )
        .groupBy("location_id", format_year_month("date").alias("period"))
        .agg(
            count("*").alias("value_count"),
            F.max("us_aqi").alias("max_us_aqi"),
            kll_sketch_agg_double("us_aqi", MONTHLY_SKETCH_SIZE).alias("sketch"),
        )
    )
    stored_df = write_parquet(
        monthly_df, resolve_output_folder(spark, output_dir), "monthly_aqi_sketches"
    )
    overall_df = stored_df.groupBy("location_id").agg(
        lit("all").alias("period"),
        F.sum("value_count").alias("value_count"),
        F.max("max_us_aqi").alias("max_us_aqi"),
        kll_merge_agg_double("sketch", MONTHLY_SKETCH_SIZE).alias("sketch"),
    )
    return _extract_sketch_quantiles(
        stored_df.unionByName(overall_df), {"p50": 0.5, "p95": 0.95}
    )


def _extract_sketch_quantiles(
    summary_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Replace ``sketch`` with the named quantile columns, which are null for empty sketches."""
    has_values = col("value_count") > 0
    quantile_cols = {
        name: when(
            has_values, kll_sketch_get_quantile_double("sketch", lit(probability))
        )
        for name, probability in probabilities.items()
    }
    return summary_df.withColumns(quantile_cols).drop("sketch")
