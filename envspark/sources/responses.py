"""Validate landed responses and explode the valid ones into hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_overlap,
    arrays_zip,
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_subtract,
    when,
)

from envspark.functions.clock import from_epoch
from envspark.functions.expressions import (
    built_once,
    with_optimizer_barrier,
    null_as_false,
)
from envspark.functions.zones import is_zone, resolve_alias, utc_to_local
from envspark.schemas import AIR, RUN_KEYS, RUN_HOUR_KEYS, WEATHER, Feed
from envspark.sources.tables import replace_nan_with_null

STATUS_OK = "ok"
STATUS_ABSENT = "absent"


@built_once
def step_count() -> Column:
    """Return the number of steps on a response's time axis. The end time is exclusive."""
    duration = try_subtract("hourly.time_end", "hourly.time_start")
    interval = col("hourly.interval_seconds")
    return when(interval > 0, call_function("div", duration - 1, interval) + 1)


def has_succeeded() -> Column:
    """Return whether the request succeeded with a response body, valid or not."""
    # The first condition is redundant, but using one small field lets the scan prune measure arrays.
    has_body = null_as_false(col("hourly.interval_seconds") > 0) | isnotnull("hourly")
    return isnull("error") & has_body


def with_status(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add ``status``: 'ok', or the response's first validation failure."""
    return responses.select("*", with_optimizer_barrier(status=_status(feed)))


def usable(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return valid responses, deduplicated before exploding while each run is still one row."""
    return (
        with_status(responses, feed)
        .filter(col("status") == STATUS_OK)
        .dropDuplicates(RUN_KEYS)
    )


def find_invalid_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return invalid responses, deduplicated by run, with the failure reason in ``status``."""
    return (
        with_status(responses, feed)
        .filter(col("status") != STATUS_OK)
        .dropDuplicates(RUN_KEYS)
    )


def extract_hours(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid responses into one row per time step. Measure arrays are resolved by name."""
    entries = arrays_zip(*(f"hourly.{measure}" for measure in feed.measures))
    return replace_nan_with_null(
        usable(responses, feed)
        .withColumn("axis", _time_axis())
        .select(*RUN_KEYS, "axis", posexplode(entries).alias("step", "entry"))
        .withColumn("valid_at", _time_of_step(col("axis"), col("step")))
        .select(
            *RUN_HOUR_KEYS,
            utc_to_local("valid_at", col("axis.zone")).alias("date"),
            "entry.*",
        )
    )


def find_mergeable_runs(weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Find runs where both responses are valid and share a local hour, without exploding them."""

    def select_time_axes(responses: DataFrame, feed: Feed) -> DataFrame:
        return usable(responses.withColumn(feed.name, _time_axis()), feed).select(
            *RUN_KEYS, feed.name
        )

    joined_df = select_time_axes(weather_df, WEATHER).join(
        select_time_axes(air_df, AIR), RUN_KEYS
    )
    return joined_df.filter(_local_hours_overlap(WEATHER.name, AIR.name)).select(
        *RUN_KEYS
    )


def find_aborted_runs(weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Find runs lacking a valid response in either feed, with ``weather_status`` and ``air_status``.

    A feed with no response has the status 'absent'.
    """
    weather_status_df = with_status(weather_df, WEATHER).select(
        *RUN_KEYS, col("status").alias("weather")
    )
    air_status_df = with_status(air_df, AIR).select(
        *RUN_KEYS, col("status").alias("air")
    )
    return (
        weather_status_df.unionByName(air_status_df, allowMissingColumns=True)
        .groupBy(*RUN_KEYS)
        .agg(F.max("weather").alias("weather_status"), F.max("air").alias("air_status"))
        .fillna(STATUS_ABSENT)
        .filter((col("weather_status") != STATUS_OK) | (col("air_status") != STATUS_OK))
    )


@built_once
def _status(feed: Feed) -> Column:
    start = col("hourly.time_start")
    end = col("hourly.time_end")
    has_steps = (col("hourly.interval_seconds") > 0) & (end > start)
    lengths = array_distinct(array(*(array_size(f"hourly.{m}") for m in feed.measures)))
    lengths_match = (size(lengths) == 1) & (lengths[0] == step_count())
    return (
        when(isnotnull("error"), "request_failed")
        .when(isnull("hourly"), "no_body")
        .when(~null_as_false(is_zone("timezone")), "bad_timezone")
        .when(~null_as_false(has_steps), "no_steps")
        .when(~null_as_false(lengths_match), "bad_length")
        # A time axis outside the supported timestamp range has no steps that can be stored.
        .when(from_epoch(start).isNull() | from_epoch(end).isNull(), "no_steps")
        .otherwise(STATUS_OK)
    )


@built_once
def _time_axis() -> Column:
    """Build a struct of a response's time axis and time zone, without the measure arrays."""
    return struct(
        col("hourly.time_start").alias("start"),
        col("hourly.interval_seconds").cast("bigint").alias("interval"),
        step_count().alias("steps"),
        resolve_alias("timezone").alias("zone"),
    )


def _time_of_step(axis: Column, step: Column) -> Column:
    return from_epoch(axis["start"] + step * axis["interval"])


@built_once
def _local_hours_overlap(one_axis: str, other_axis: str) -> Column:
    def to_local_hours(axis: Column) -> Column:
        steps = sequence(lit(0), axis["steps"] - 1)
        return transform(
            steps, lambda step: utc_to_local(_time_of_step(axis, step), axis["zone"])
        )

    left, right = col(one_axis), col(other_axis)
    # This cheap check short-circuits the array comparison for nearly all runs.
    has_same_start = (left["start"] == right["start"]) & (left["zone"] == right["zone"])
    return has_same_start | arrays_overlap(to_local_hours(left), to_local_hours(right))
