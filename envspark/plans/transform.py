"""Transform the extracted feeds, either end to end or as individual steps."""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, when

from envspark.functions.expressions import built_once, count_nulls, sum_or_zero, total
from envspark.functions.scores import DEFAULT_RULES, ScoringRules
from envspark.operators.cleaning import (
    deduplicate_with_counts,
    distinct_hours,
    fill_gaps,
    fill_scored_hours,
)
from envspark.operators.merge import (
    score_distinct_hours,
    is_skewed_hour,
    merge_feeds,
    count_join_pairs,
    merge_and_score_hours,
)
from envspark.operators.profile import (
    PROFILED_COLUMNS,
    profile_numbers,
    summarize_numbers,
)
from envspark.operators.reshape import normalize_columns
from envspark.plans.inputs import read_archived_feeds
from envspark.reporting import format_table
from envspark.schemas import (
    AIR,
    MEASURES,
    RUN_KEYS,
    RUN_HOUR_KEYS,
    SCORED_HOURS_SCHEMA,
    SCORES,
    WEATHER,
)
from envspark.sources.tables import read_hours, read_split_hours
from envspark.workspace import observe_metrics, write_scratch_table

log = logging.getLogger(__name__)

Diagnostics = Literal["none", "summary", "quartiles"]

_PROFILERS = {"summary": summarize_numbers, "quartiles": profile_numbers}


def transform(
    weather_df: DataFrame,
    air_df: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    diagnostics: Diagnostics = "summary",
) -> DataFrame:
    """Build the cleaned wide table from both feeds' hourly rows and log data quality metrics.

    ``diagnostics`` selects the logged column profile: a one-pass 'summary' with approximate
    quartiles, or exact 'quartiles'. With 'none' nothing is logged, and the result is one lazy plan.
    """
    distinct_df = score_distinct_hours(
        normalize_columns(weather_df), normalize_columns(air_df), rules
    )
    if diagnostics == "none":
        return fill_scored_hours(distinct_df)
    # Store a null bitmask with the result so the rows can be profiled as they were before filling.
    null_bitmask, unfilled_columns = _null_bitmask_expressions()
    filled_df = fill_scored_hours(
        distinct_df.withColumns({"gaps": null_bitmask, "weight": col("copies")})
    )
    observed_df, metrics = observe_metrics(
        filled_df, merged=sum_or_zero("weight"), kept=count("*")
    )
    cleaned_df = write_scratch_table(observed_df)
    profile_df = _PROFILERS[diagnostics](
        cleaned_df.withColumns(unfilled_columns), PROFILED_COLUMNS, "weight"
    )
    _log_diagnostics(profile_df, **metrics.get)
    return cleaned_df.drop("gaps", "weight")


@built_once
def _null_bitmask_expressions() -> tuple[Column, dict[str, Column]]:
    """Return a bitmask of null measures and scores, and expressions restoring nulls from ``gaps``."""
    bits = {name: 1 << position for position, name in enumerate((*MEASURES, *SCORES))}
    null_bitmask = total(isnull(name).cast("long") * bit for name, bit in bits.items())
    was_present = {name: col("gaps").bitwiseAND(bit) == 0 for name, bit in bits.items()}
    return null_bitmask, {name: when(was_present[name], col(name)) for name in bits}


def _log_diagnostics(profile_df: DataFrame, merged: int, kept: int) -> None:
    rows = profile_df.withColumn("null_count", merged - col("value_count")).collect()
    rows.sort(key=lambda row: PROFILED_COLUMNS.index(row.column_name))
    log.info("Column profile and null counts before cleaning:\n%s", format_table(rows))
    log.info(
        "Of %d merged rows, %d are duplicates and were removed", merged, merged - kept
    )
    log.info(
        "The cleaned table has %d rows in %d columns", kept, len(SCORED_HOURS_SCHEMA)
    )


def transform_clean_hours(
    spark: SparkSession, data_dir: str, diagnostics: Diagnostics = "summary"
) -> DataFrame:
    """Merge, score, flag, deduplicate and gap-fill each run in the archive."""
    return transform(*read_archived_feeds(spark, data_dir), diagnostics=diagnostics)


def merge_feeds_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join weather with air quality and pollen on the local hour."""
    weather_df, air_df = read_archived_feeds(spark, data_dir)
    pair_counts_df, metrics = observe_metrics(
        count_join_pairs(weather_df, air_df), merged=sum_or_zero("pairs")
    )
    skewed_hours_df = write_scratch_table(pair_counts_df.filter(is_skewed_hour()))
    log.info("The merge gives %d rows", metrics.get["merged"])
    return merge_feeds(weather_df, air_df, counts=skewed_hours_df)


def hourly_scores_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds and add the two scores and eight flags, with no cleaning."""
    return merge_and_score_hours(*read_archived_feeds(spark, data_dir))


def drop_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather archive, returning each distinct row with its occurrence count."""
    weather_df = read_hours(spark, data_dir, WEATHER)
    duplicate_count = sum_or_zero(col("copies") - 1)
    (removed_count,) = (
        deduplicate_with_counts(weather_df.select(*RUN_HOUR_KEYS))
        .agg(duplicate_count)
        .first()
    )
    log.info("Removed %d duplicate rows", removed_count)
    return deduplicate_with_counts(weather_df)


def fill_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing air and pollen values within each run, and count the filled cells."""
    null_count = count_nulls(AIR.measures)
    air_hours = read_split_hours(spark, data_dir, AIR)
    distinct_df = distinct_hours(air_hours).withColumn("missing_before", null_count)
    return fill_gaps(
        distinct_df, AIR.measures, within=RUN_KEYS, order=["valid_at"]
    ).select(
        *AIR.hours_schema.names,
        (col("missing_before") - null_count).alias("filled_cells"),
    )
