"""Exact quantiles for groups of any size, computed from value counts.

Spark's built-in ``percentile`` holds all of a group's values in one task's memory. Here the values
are split into range partitions of bounded size, and each task ranks only its own range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    spark_partition_id,
    when,
)

from envspark.operators.skew import salted_join, estimate_partition_count
from envspark.workspace import checkpoint, write_scratch_table


def count_values(
    df: DataFrame, keys: list[str], weight: str | None = None
) -> DataFrame:
    """Materialize the frequency of each non-null ``value`` per group as ``weight``.

    The result is the input to the other functions in this module.
    """
    frequency = F.sum(weight) if weight else count("*")
    non_null_rows = df.filter(isnotnull("value"))
    return write_scratch_table(
        non_null_rows.groupBy(*keys, "value").agg(frequency.alias("weight"))
    )


def exact_quantiles(
    value_counts: DataFrame, keys: list[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles per group, using linear interpolation."""
    quantiles = [
        _quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    num_partitions = estimate_partition_count(
        value_counts.sparkSession, value_counts.count()
    )
    return (
        _add_cumulative_counts(value_counts, keys, num_partitions)
        .groupBy(*keys, "value_count")
        .agg(*quantiles)
    )


def median_and_mad(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``value_count``, ``median_value`` and median absolute deviation ``mad`` per group."""
    medians = write_scratch_table(
        exact_quantiles(value_counts, keys, {"median_value": 0.5})
    )
    num_partitions = estimate_partition_count(
        value_counts.sparkSession, value_counts.count()
    )
    deviations = (
        salted_join(
            value_counts,
            medians,
            keys,
            "value",
            counted_in="value_count",
            tasks=num_partitions,
        )
        .withColumn("value", F.abs(col("value") - col("median_value")))
        .drop("value_count")
    )
    ranked = _add_cumulative_counts(deviations, keys, num_partitions)
    return ranked.groupBy(*keys, "value_count", "median_value").agg(
        _quantile(0.5).alias("mad")
    )


def _add_cumulative_counts(
    value_counts: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Add each group's total as ``value_count`` and each value's cumulative count as ``reached``."""
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = value_counts.repartitionByRange(num_partitions, *keys, "value")
    ranges = checkpoint(partitioned.withColumn("range", spark_partition_id()))
    group_window = Window.partitionBy(*keys)
    offsets = (
        ranges.groupBy(*keys, "range")
        .agg(F.sum("weight").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("range")) - col("size")
        )
        .withColumn("value_count", F.sum("size").over(group_window))
    )
    running_count = F.sum("weight").over(
        Window.partitionBy(*keys, "range").orderBy("value")
    )
    # A sort-merge join reuses the window's sort order and avoids a hash table of all groups.
    return (
        ranges.repartition(num_partitions, *keys, "range")
        .withColumn("reached", running_count)
        .join(offsets.hint("merge"), [*keys, "range"])
        .withColumn("reached", col("below") + col("reached"))
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate expression that interpolates a quantile from cumulative counts."""
    index = probability * (col("value_count") - 1)
    lower = F.min(when(col("reached") > floor(index), col("value")))
    upper = F.min(when(col("reached") > ceil(index), col("value")))
    fraction = F.max(index % 1)
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
