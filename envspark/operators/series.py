"""Window operations on per-site time series of any length.

A window partitioned only by site would sort the site's entire history in one task. Instead, each
series is split into multi-day blocks that are processed in parallel, and only one or two boundary
rows per block are shuffled to combine them. Timestamps must be unique within a site.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    lag,
    last,
    least,
    max_by,
    min_by,
    posexplode,
    sequence,
    when,
)

from envspark.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    interval,
    interval_since_epoch,
    to_whole_units,
)
from envspark.functions.expressions import alias_columns

BLOCK_DURATION = 14 * DAY

_SITE_KEY = "location_id"
_SITE_BLOCK_KEYS = [_SITE_KEY, "block"]


class PartialAggregate(NamedTuple):
    """An aggregate whose partial results can be merged with the same function: sum, min or max."""

    function: Callable[[str], Column]
    of: Column


def build_hourly_spine(
    hours: DataFrame, block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Generate hourly ``valid_at`` rows from each site's first timestamp up to at most its last."""
    block_end = least("until", col("block_start") + interval(block - HOUR))
    return (
        hours.groupBy(_SITE_KEY)
        .agg(F.min("valid_at").alias("since"), F.max("valid_at").alias("until"))
        .withColumn("block_start", explode(sequence("since", "until", interval(block))))
        .repartition(_SITE_KEY, "block_start")
        .withColumn(
            "valid_at", explode(sequence("block_start", block_end, interval(HOUR)))
        )
        .select(_SITE_KEY, "valid_at")
    )


def fill_series(
    hours: DataFrame, columns: Sequence[str], block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Forward-fill nulls within each site, then backward-fill any leading nulls."""
    with_block = hours.withColumn("block", _block_index(col("valid_at"), block))
    non_null_times = {name: when(isnotnull(name), col("valid_at")) for name in columns}
    boundaries = with_block.groupBy(*_SITE_BLOCK_KEYS).agg(
        *(
            min_by(name, non_null_times[name]).alias(f"first_{name}")
            for name in columns
        ),
        *(max_by(name, non_null_times[name]).alias(f"last_{name}") for name in columns),
    )
    site_window = Window.partitionBy(_SITE_KEY).orderBy("block")
    preceding_blocks = _cumulative_window(site_window, -1)
    all_blocks = _cumulative_window(site_window, Window.unboundedFollowing)
    carryover = {
        f"incoming_{name}": coalesce(
            last(f"last_{name}", ignorenulls=True).over(preceding_blocks),
            first(f"first_{name}", ignorenulls=True).over(all_blocks),
        )
        for name in columns
    }
    running_window = _cumulative_window(
        Window.partitionBy(*_SITE_BLOCK_KEYS).orderBy("valid_at"), Window.currentRow
    )
    return (
        with_block.join(
            boundaries.select(*_SITE_BLOCK_KEYS, *alias_columns(carryover)),
            _SITE_BLOCK_KEYS,
        )
        .withColumns(
            {
                name: _last_value_across_blocks(name, col(name), running_window)
                for name in columns
            }
        )
        .select(*hours.columns)
    )


def add_nearest_non_null(
    df: DataFrame,
    time: str,
    values: Mapping[str, Column],
    *,
    from_later: bool = False,
    include_own: bool = True,
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Add the nearest preceding non-null value of each named expression within a site.

    ``from_later`` searches following rows instead. ``include_own`` includes the current row.
    """
    sort_order, nearest_by = (desc, min_by) if from_later else (asc, max_by)
    with_block = df.withColumn("block", _block_index(col(time), block))
    boundary_aggregates = {
        name: nearest_by(value, when(value.isNotNull(), col(time)))
        for name, value in values.items()
    }
    preceding_blocks = _cumulative_window(
        Window.partitionBy(_SITE_KEY).orderBy(sort_order("block")), -1
    )
    carryover = {
        f"incoming_{name}": last(name, ignorenulls=True).over(preceding_blocks)
        for name in values
    }
    boundaries = with_block.groupBy(*_SITE_BLOCK_KEYS).agg(
        *alias_columns(boundary_aggregates)
    )
    block_window = Window.partitionBy(*_SITE_BLOCK_KEYS).orderBy(sort_order(time))
    running_window = _cumulative_window(
        block_window, Window.currentRow if include_own else -1
    )
    return (
        with_block.join(
            boundaries.select(*_SITE_BLOCK_KEYS, *alias_columns(carryover)),
            _SITE_BLOCK_KEYS,
        )
        .withColumns(
            {
                name: _last_value_across_blocks(name, values[name], running_window)
                for name in values
            }
        )
        .select(*df.columns, *values)
    )


def sessionize(
    hours: DataFrame,
    continues: Callable[[Column], Column],
    totals: Mapping[str, PartialAggregate],
    block: timedelta = BLOCK_DURATION,
) -> DataFrame:
    """Return one row per site and session with ``first_valid_at``, ``last_valid_at`` and totals.

    ``continues`` takes the interval since the previous row and returns whether to extend the session.
    """
    time = col("valid_at")
    totals = {
        "first_valid_at": PartialAggregate(F.min, time),
        "last_valid_at": PartialAggregate(F.max, time),
        **totals,
    }
    aggregates = [
        aggregate.function(name).alias(name) for name, aggregate in totals.items()
    ]

    def merge_sessions(
        sessions: DataFrame, partition_keys: list[str], across_blocks: bool
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("first_valid_at")
        is_same_session = continues(
            col("first_valid_at") - lag("last_valid_at").over(window)
        )
        if across_blocks:
            is_same_session &= lag("block").over(window) != col("block")
        return (
            sessions.withColumn("opens", when(is_same_session, 0).otherwise(1))
            .withColumn("stretch", F.sum("opens").over(window))
            .groupBy(*partition_keys, "stretch")
            .agg(*aggregates)
        )

    single_row_sessions = hours.select(
        _SITE_KEY,
        _block_index(time, block).alias("block"),
        *(aggregate.of.alias(name) for name, aggregate in totals.items()),
    )
    block_sessions = merge_sessions(
        single_row_sessions, _SITE_BLOCK_KEYS, across_blocks=False
    )
    # Only a block's first and last sessions can span blocks; the rest stay partitioned by block.
    is_last = col("stretch") == F.max("stretch").over(
        Window.partitionBy(*_SITE_BLOCK_KEYS)
    )
    is_inner = (col("stretch") > 1) & ~is_last
    block_sessions = block_sessions.withColumn(
        "inner_block", when(is_inner, col("block"))
    )
    return merge_sessions(
        block_sessions, [_SITE_KEY, "inner_block"], across_blocks=True
    ).select(_SITE_KEY, *totals)


def rolling_means(
    hours: DataFrame, window_hours: Mapping[str, int], block: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Compute the trailing n-hour ``<column>_mean_<n>h`` and non-null count ``<column>_hours``.

    Windows are based on elapsed time and exclude their start. Rows near the end of a block are
    replicated into the later blocks whose windows include them.
    """
    time = col("valid_at")
    max_lookback = interval(max(window_hours.values()) * HOUR)
    target_blocks = sequence(
        _block_index(time, block), _block_index(time + max_lookback, block)
    )
    block_window = Window.partitionBy(*_SITE_BLOCK_KEYS).orderBy("micros")
    rolling_exprs = {}
    for name, num_hours in window_hours.items():
        rolling_window = block_window.rangeBetween(
            1 - num_hours * HOUR // MICROSECOND, Window.currentRow
        )
        rolling_exprs[f"{name}_mean_{num_hours}h"] = avg(name).over(rolling_window)
        rolling_exprs[f"{name}_hours"] = count(name).over(rolling_window)
    return (
        hours.withColumn(
            "micros", to_whole_units(MICROSECOND, interval_since_epoch(time))
        )
        .select("*", posexplode(target_blocks).alias("blocks_ahead", "block"))
        .withColumns(rolling_exprs)
        .filter(col("blocks_ahead") == 0)
        .select(_SITE_KEY, "valid_at", *rolling_exprs)
    )


def _block_index(time: Column, block: timedelta) -> Column:
    return to_whole_units(block, interval_since_epoch(time))


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _last_value_across_blocks(
    name: str, value: Column, running_window: WindowSpec
) -> Column:
    """Return the window's last non-null value, falling back to the carryover from other blocks."""
    return coalesce(
        last(value, ignorenulls=True).over(running_window), f"incoming_{name}"
    )
