"""The current forecast: the latest run's values for each site and hour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from envspark.functions.expressions import (
    round_for_comparison,
    count_nulls,
    null_if_any_missing,
    argmax_name,
)
from envspark.functions.scores import DEFAULT_RULES, pollen_mean, score
from envspark.operators.latest import get_latest_conditions
from envspark.operators.reshape import union_all
from envspark.operators.series import fill_series, build_hourly_spine
from envspark.plans.inputs import read_archived_feeds, read_current_hours
from envspark.schemas import AIR, FEEDS, POLLENS, RUN_HOUR_KEYS, SITE_HOUR_KEYS, WEATHER
from envspark.sinks.files import write_parquet
from envspark.sources.tables import read_measure_catalog
from envspark.workspace import resolve_output_folder, write_scratch_table


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site and hour using the latest values of both feeds, joined on the UTC timestamp."""
    return get_latest_conditions(*read_archived_feeds(spark, data_dir))


def planting_readiness_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down hourly planting readiness by term and identify the term with the largest shortfall."""
    terms = DEFAULT_RULES.planting_terms()
    shortfalls = {
        name: term.full_points - col(f"{name}_points") for name, term in terms.items()
    }
    scored_df = read_current_hours(spark, data_dir, WEATHER).select(
        *SITE_HOUR_KEYS,
        "date",
        *(term.points().alias(f"{name}_points") for name, term in terms.items()),
        score(terms.values()).alias("planting_readiness"),
    )
    return scored_df.withColumn(
        "limiting_factor", _argmax_name(shortfalls, "planting_readiness")
    )


def allergy_risk_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down hourly allergy risk by term and count the non-null pollen measures."""
    terms = DEFAULT_RULES.allergy_terms()
    points_columns = {
        "particles": "particle_points",
        "ozone": "ozone_points",
        "pollen": "pollen_points",
    }
    scored_df = read_current_hours(spark, data_dir, AIR).select(
        *SITE_HOUR_KEYS,
        "date",
        pollen_mean().alias("pollen_mean"),
        (len(POLLENS) - count_nulls(POLLENS)).alias("pollens_reported"),
        *(term.points().alias(points_columns[name]) for name, term in terms.items()),
        score(terms.values()).alias("allergy_risk"),
    )
    return scored_df.withColumn(
        "main_driver", _argmax_name(points_columns, "allergy_risk")
    )


def _argmax_name(candidates: Mapping[str, Column | str], score_column: str) -> Column:
    """Return the name of the largest candidate, or null if the score is missing."""
    return argmax_name(
        {
            name: null_if_any_missing([score_column], round_for_comparison(value))
            for name, value in candidates.items()
        }
    )


def continuous_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each site's runs into a continuous hourly series, filling missing hours and values."""
    current_df = write_scratch_table(
        read_current_hours(spark, data_dir, WEATHER).drop("run_at", "date")
    )
    spine_df = build_hourly_spine(current_df).withColumn("is_step", lit(True))
    # Rows not aligned to the spine (e.g. after a time zone change) are used for filling, then dropped.
    series_df = spine_df.join(
        current_df.withColumn("has_forecast", lit(True)), SITE_HOUR_KEYS, "full"
    )
    return (
        fill_series(series_df, WEATHER.measures)
        .filter("is_step")
        .select(
            *SITE_HOUR_KEYS,
            isnotnull("has_forecast").alias("has_forecast"),
            *WEATHER.measures,
        )
    )


def measures_long_format(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current forecast as one row per site, hour and variable, with its unit."""
    long_df = union_all(
        read_current_hours(spark, data_dir, feed)
        .unpivot(RUN_HOUR_KEYS, feed.measures, "variable", "measure_value")
        .withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    # Safe to broadcast: at most one row per measure.
    units = read_measure_catalog(spark, data_dir).select("variable", "unit")
    enriched_df = (
        long_df.filter(isnotnull("measure_value"))
        .join(broadcast(units), "variable", "left")
        .select(*SITE_HOUR_KEYS, "variable", "run_at", "feed", "measure_value", "unit")
    )
    return write_parquet(
        enriched_df, resolve_output_folder(spark, output_dir), "current_measures"
    )
