"""Deduplication and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, first, lag, last, struct

from envspark.functions.expressions import built_once
from envspark.functions.scores import DEFAULT_RULES, ScoringRules
from envspark.operators.merge import VALID_AT_COLUMNS, score_distinct_hours
from envspark.operators.skew import find_hot_keys, estimate_partition_count
from envspark.schemas import MEASURES, RUN_KEYS, RUN_HOUR_KEYS, SCORES


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def distinct_hours(hourly_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per run and timestamp.

    Rows with the same key are exact duplicates, so only keys are compared and unused measure
    columns can be pruned.

    Rows are repartitioned by run into bounded partitions and sorted within them, so downstream
    per-run steps need no shuffle. Only skewed runs are deduplicated beforehand, as doing so for all
    runs would hold every row of an input split in memory. To bound task size before the shuffle
    too, read an archive with :func:`envspark.sources.tables.read_split_hours`.
    """
    hot_keys = find_hot_keys(hourly_df, RUN_KEYS)
    deduped_hot_runs = hourly_df.join(hot_keys, RUN_KEYS, "left_semi").dropDuplicates(
        RUN_HOUR_KEYS
    )
    time_key = struct("valid_at")
    prev_time_key = lag(time_key).over(
        Window.partitionBy(*RUN_KEYS).orderBy("valid_at")
    )
    return (
        hourly_df.join(hot_keys, RUN_KEYS, "left_anti")
        .unionByName(deduped_hot_runs)
        .repartition(
            estimate_partition_count(hourly_df.sparkSession, hourly_df.count()),
            *RUN_KEYS,
        )
        .withColumn("_is_copy", time_key.eqNullSafe(prev_time_key))
        .filter(~col("_is_copy"))
        .select(*hourly_df.columns)
    )


def fill_gaps(
    df: DataFrame, columns: Sequence[str], within: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each group, then backward-fill leading nulls.

    Each group is sorted in a single task. This is fine for the distinct hours of a run, which the
    forecast horizon limits to a few hundred. For a site's full history, use
    :func:`envspark.operators.series.fill_series`.
    """
    return df.withColumns(
        _build_fill_expressions(tuple(columns), tuple(within), tuple(order))
    )


@built_once
def _build_fill_expressions(
    columns: tuple[str, ...], within: tuple[str, ...], order: tuple[str, ...]
) -> dict[str, Column]:
    window = Window.partitionBy(*within).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only leading nulls need a backward fill, from the group's first non-null value. A frame from
    # the current row to the end is equivalent, but Spark evaluates it in quadratic time.
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: coalesce(
            last(name, ignorenulls=True).over(running_window),
            first(name, ignorenulls=True).over(full_window),
        )
        for name in columns
    }


def fill_scored_hours(scored_df: DataFrame) -> DataFrame:
    """Fill null measures and scores from :func:`score_distinct_hours` within each run.

    Scores are filled rather than recomputed, and flags still reflect the unfilled values.
    """
    filled_df = fill_gaps(
        scored_df,
        [*MEASURES, *SCORES],
        within=RUN_KEYS,
        order=["date", *VALID_AT_COLUMNS],
    )
    return filled_df.drop(*VALID_AT_COLUMNS, "copies")


def clean_hours(
    weather: DataFrame, air: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Merge, score, flag, deduplicate and fill gaps in a single lazy plan."""
    return fill_scored_hours(score_distinct_hours(weather, air, rules))
