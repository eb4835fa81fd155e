"""Column profiling. Timestamps are profiled as epoch seconds, without a standard deviation.

Numeric profiles ignore nulls and use the ``weight`` column as each row's frequency.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from envspark.functions.clock import SECOND, to_fractional_units, interval_since_epoch
from envspark.functions.expressions import alias_columns, name_at_index
from envspark.operators.quantiles import count_values, exact_quantiles
from envspark.operators.reshape import unpivot_by_index, fill_missing_groups
from envspark.schemas import FLAGS, MEASURES, SCORES

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
PROFILED_COLUMNS = ("date", *MEASURES, *SCORES, *FLAGS)


def summarize_numbers(
    rows: DataFrame, columns: Sequence[str], weight: str
) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min, max and quartiles in one pass.

    The quartiles (``about_q25`` etc.) are approximated from a histogram. They are accurate to
    within 0.5%, or one hour for timestamps.
    """
    value = col("value")
    timestamp_indices = [
        columns.index(name) for name in _get_timestamp_columns(rows) if name in columns
    ]
    scaled_value = when(col("place").isin(timestamp_indices), value / 3600).otherwise(
        log(F.abs(value)) * 200
    )
    bins = (
        _unpivot_columns(rows, columns, weight)
        .groupBy("place", 2 * floor(scaled_value) + (value < 0).cast("long"))
        .agg(*_build_moment_aggregates(value, col(weight)))
    )
    bin_mean = col("total") / col("count")
    quartiles = percentile(bin_mean, list(QUARTILES.values()), col("count"))
    approx_quartiles = {
        f"about_{name}": quartiles[index] for index, name in enumerate(QUARTILES)
    }
    return _build_profile(
        bins, rows, columns, centre=lit(0), quartiles=approx_quartiles
    )


def profile_numbers(rows: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    """Compute the :func:`summarize_numbers` statistics with exact quartiles.

    This requires a shuffle of the distinct values.
    """
    value_counts = count_values(
        _unpivot_columns(rows, columns, weight), ["place"], weight
    )
    # Small enough to broadcast: one row per profiled column.
    quartiles = broadcast(exact_quantiles(value_counts, ["place"], QUARTILES))
    moments = (
        value_counts.join(quartiles, "place")
        .groupBy("place", *QUARTILES)
        .agg(*_build_moment_aggregates(col("value") - col("q50"), col("weight")))
    )
    exact_quartiles = {name: F.max(name) for name in QUARTILES}
    return _build_profile(
        moments, rows, columns, centre=F.max("q50"), quartiles=exact_quartiles
    )


def profile_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, distinct count and mode, breaking ties by smallest value."""
    profile = (
        rows.unpivot([], columns, "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("uses"))
        .groupBy("column_name")
        .agg(
            F.sum("uses").alias("value_count"),
            F.count("*").alias("unique_count"),
            min_by("value", struct(-col("uses"), "value")).alias("top_value"),
            F.max("uses").alias("top_count"),
        )
    )
    return fill_missing_groups(profile, column_name=columns).fillna(
        0, ["value_count", "unique_count"]
    )


def _get_timestamp_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]


def _unpivot_columns(rows: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    epoch_seconds = {
        name: to_fractional_units(SECOND, interval_since_epoch(col(name)))
        for name in _get_timestamp_columns(rows)
    }
    return unpivot_by_index(rows.withColumns(epoch_seconds), [weight], columns)


def _build_moment_aggregates(offset: Column, weight: Column) -> list[Column]:
    """Build partial aggregates: weighted count, sum and sum of squares, plus min and max.

    Using offsets from a centre near the mean keeps the sums numerically stable.
    """
    return [
        F.sum(weight).alias("count"),
        F.sum(offset * weight).alias("total"),
        F.sum(offset * offset * weight).alias("squares"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]


def _build_profile(
    moments: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    centre: Column,
    quartiles: Mapping[str, Column],
) -> DataFrame:
    """Merge partial results from :func:`_build_moment_aggregates` into one row per column."""
    column_name = name_at_index(columns, "place")
    count = F.sum("count")
    total = F.sum("total")
    sum_squared_deviations = greatest(F.sum("squares") - total * total / count, lit(0))
    stddev = sqrt(try_divide(sum_squared_deviations, count - 1))
    profile = moments.groupBy("place").agg(
        column_name.alias("column_name"),
        count.alias("value_count"),
        (centre + total / count).alias("mean_value"),
        when(~column_name.isin(_get_timestamp_columns(rows)), stddev).alias(
            "std_value"
        ),
        F.min("least").alias("min_value"),
        *alias_columns(quartiles),
        F.max("greatest").alias("max_value"),
    )
    return fill_missing_groups(profile.drop("place"), column_name=columns).fillna(
        0, "value_count"
    )
