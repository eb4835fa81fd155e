"""Select the latest records across overlapping forecast runs.

These operators use aggregation instead of window ranking, so a site with many runs is partially
aggregated before the shuffle rather than sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from envspark.functions.clock import HOUR, to_fractional_units
from envspark.functions.expressions import as_flag
from envspark.functions.scores import DEFAULT_RULES, ScoringRules
from envspark.operators.cleaning import distinct_hours
from envspark.operators.merge import join_feeds
from envspark.operators.scoring import add_scores_and_flags
from envspark.schemas import MEASURES, RUN_KEYS, RUN_HOUR_KEYS, SITE_HOUR_KEYS


def newest_per_hour(hours: DataFrame) -> DataFrame:
    """Return the latest run's full row, including nulls, for each site and ``valid_at``."""
    value_columns = [name for name in hours.columns if name not in RUN_HOUR_KEYS]
    return hours.groupBy(*SITE_HOUR_KEYS).agg(
        F.max("run_at").alias("run_at"),
        *(max_by(name, "run_at").alias(name) for name in value_columns),
    )


def get_latest_conditions(
    weather: DataFrame, air: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Inner join each feed's latest records on site and ``valid_at``, then add scores and flags."""
    latest_weather = newest_per_hour(weather).withColumnRenamed(
        "run_at", "weather_run_at"
    )
    latest_air = newest_per_hour(air.drop("date")).withColumnRenamed(
        "run_at", "air_run_at"
    )
    joined = join_feeds(latest_weather, latest_air, SITE_HOUR_KEYS).select(
        *SITE_HOUR_KEYS, "date", "weather_run_at", "air_run_at", *MEASURES
    )
    return add_scores_and_flags(joined, rules)


def get_latest_runs(df: DataFrame) -> DataFrame:
    """Return the latest ``run_at`` for each site."""
    return df.groupBy("location_id").agg(F.max("run_at").alias("run_at"))


def keep_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate hourly rows or responses and filter them to the given runs.

    Deduplication comes first so that duplicates can't skew the join. If Spark can broadcast
    ``runs``, it still applies the filter before the shuffle.
    """
    dedup_keys = [name for name in RUN_HOUR_KEYS if name in df.columns]
    return df.dropDuplicates(dedup_keys).join(runs, RUN_KEYS, "left_semi")


def get_superseded_forecasts(hours: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Join superseded forecasts issued at or before ``valid_at`` to the latest run's values.

    Adds ``final_<measure>`` for each listed measure, and ``lead_hours``.
    """
    run_at = col("run_at")
    valid_at = col("valid_at")
    final_forecasts = newest_per_hour(
        hours.select(*RUN_HOUR_KEYS, *measures)
    ).withColumnsRenamed({name: f"final_{name}" for name in ("run_at", *measures)})
    return (
        distinct_hours(hours.filter(run_at <= valid_at))
        .join(final_forecasts, SITE_HOUR_KEYS)
        .filter(run_at < col("final_run_at"))
        .withColumn("lead_hours", to_fractional_units(HOUR, valid_at - run_at))
        .drop("final_run_at")
    )


def label_rain_forecasts(weather: DataFrame) -> DataFrame:
    """Return superseded rain forecasts with ``raw_probability`` and a binary ``label``.

    The label is 1 if the final forecast has precipitation.
    """
    probability_pct = col("precipitation_probability")
    final_precipitation = col("final_precipitation")
    return (
        get_superseded_forecasts(weather, ["precipitation"])
        .filter(probability_pct.between(0, 100) & final_precipitation.isNotNull())
        .withColumns(
            {
                "raw_probability": probability_pct / 100,
                "label": as_flag(final_precipitation > 0),
            }
        )
        .drop("final_precipitation")
    )
