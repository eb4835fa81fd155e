"""Parse raw JSON payloads from the forecast API into Spark's variant type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    map_filter,
    posexplode,
    size,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from envspark.functions import variant
from envspark.functions.clock import from_epoch
from envspark.functions.expressions import alias_columns, any_of, with_optimizer_barrier
from envspark.functions.units import CONVERSIONS
from envspark.functions.zones import is_zone, resolve_alias, utc_to_local
from envspark.schemas import RUN_KEYS, RUN_HOUR_KEYS, Feed

ENTRY_KEYS = ["payload_id", "entry_no", "location_id", "valid_at"]

_JSON_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def with_document(payloads_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``document``, or null if it isn't a single JSON object."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the body
    # in an array with its own hash as a sentinel, and check that the sentinel is the second element.
    body_hash = xxhash64("body")
    wrapped_json = concat(
        lit("["), "body", lit(","), body_hash.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == body_hash
    document = when(
        col("body").rlike(_JSON_OBJECT_START_PATTERN) & is_single_value,
        try_variant_get("sealed", "$[0]", "variant"),
    )
    parsed_df = payloads_df.select(
        "*", with_optimizer_barrier(sealed=try_parse_json(wrapped_json))
    )
    return parsed_df.withColumn("document", document).drop("body", "sealed")


def with_hourly_arrays(payloads_df: DataFrame) -> DataFrame:
    """Add ``document``, ``lists`` (the arrays under ``hourly``, by name) and their ``units``."""
    return with_document(payloads_df).select("*", _extract_arrays_and_units())


def parse_payloads(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's payloads into hourly arrays, setting ``reason`` on invalid payloads."""
    hour_count = array_size("lists.time")
    has_length_mismatch = any_of(
        array_size(f"lists.{name}") != hour_count for name in feed.measures
    )
    reason = (
        when(isnull("document"), "not_json")
        .when(hour_count.isNull(), "no_time_axis")
        .when(has_length_mismatch, "bad_length")
    )
    return with_hourly_arrays(payloads_df).select(
        "*", with_optimizer_barrier(reason=reason)
    )


def with_numeric_arrays(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the JSON from :func:`parse_payloads` with ``time`` and numeric measure arrays."""
    measure_arrays = {
        name: coalesce(transform(f"lists.{name}", variant.number), array())
        for name in feed.measures
    }
    unit_cols = {
        f"{name}_unit": col("units")[name]
        for name in feed.measures
        if name in CONVERSIONS
    }
    typed_df = parsed_df.select("*", "lists.time").withColumns(
        measure_arrays | unit_cols
    )
    return typed_df.drop("document", "lists", "units")


def explode_typed_hours(
    typed_df: DataFrame, feed: Feed, keep: Sequence[Column | str]
) -> DataFrame:
    """Explode :func:`with_numeric_arrays` output by hour: ``keep`` columns and US-unit measures.

    A ``raw_data`` array, if present, is exploded too and can be kept as ``entry.raw_data``.
    """
    measure_cols = {name: col(f"entry.{name}") for name in feed.measures}
    for name in CONVERSIONS.keys() & feed.measures:
        measure_cols[name] = CONVERSIONS[name].apply(
            measure_cols[name], col(f"{name}_unit")
        )
    valid_df = typed_df.filter(isnull("reason"))
    raw_cols = {"raw_data"}.intersection(typed_df.columns)
    entries_df = _explode_timed_entries(
        valid_df, arrays_zip("time", *feed.measures, *raw_cols)
    )
    return entries_df.select(*keep, *alias_columns(measure_cols))


def to_runs(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's payloads into runs with ``run_at``, ``zone``, and a ``reason`` if invalid."""
    timezone = variant.text(variant.get_variant_field("document", "timezone"))
    metadata_error = when(isnull("extracted_at"), "no_run_time")
    metadata_error = metadata_error.when(isnull("zone"), "bad_timezone")
    return (
        parse_payloads(payloads_df, feed)
        .select(
            "*",
            with_optimizer_barrier(
                zone=when(is_zone(timezone), resolve_alias(timezone))
            ),
        )
        .withColumns(
            {
                "run_at": col("extracted_at"),
                "reason": coalesce("reason", metadata_error),
            }
        )
        .select("payload_id", "feed", *RUN_KEYS, "reason", "zone", "document")
    )


def mark_superseded_payloads(runs_df: DataFrame) -> DataFrame:
    """Mark valid payloads from :func:`to_runs` as 'superseded', except the latest of each run."""
    valid_df = runs_df.filter(isnull("reason"))
    latest_df = valid_df.groupBy(*RUN_KEYS).agg(F.max("payload_id").alias("payload_id"))
    return (
        runs_df.join(
            latest_df.select("payload_id", lit(True).alias("is_last")),
            "payload_id",
            "left",
        )
        .withColumn("reason", coalesce("reason", when(isnull("is_last"), "superseded")))
        .drop("is_last")
    )


def to_archive_hours(
    runs_df: DataFrame, feed: Feed, keep_raw: bool = False
) -> DataFrame:
    """Convert valid runs from :func:`to_runs` to archive rows, optionally with ``raw_data``."""
    parsed_df = runs_df.filter(isnull("reason")).select(
        "*", _extract_arrays_and_units()
    )
    keep = [*RUN_HOUR_KEYS, utc_to_local("valid_at", col("zone")).alias("date")]
    if keep_raw:
        parsed_df = parsed_df.withColumn("raw_data", _raw_entries())
        keep = [*keep, "entry.raw_data"]
    return explode_typed_hours(with_numeric_arrays(parsed_df, feed), feed, keep)


def explode_raw_hours(payloads_df: DataFrame) -> DataFrame:
    """Explode payloads by hour, with each array's unconverted value in a ``raw_data`` object."""
    parsed_df = with_hourly_arrays(payloads_df).select(
        "*", "lists.time", _raw_entries().alias("raw_data")
    )
    return _explode_timed_entries(parsed_df, arrays_zip("time", "raw_data")).select(
        *ENTRY_KEYS, "entry.raw_data"
    )


def _extract_arrays_and_units() -> Column:
    arrays = variant.get_variant_field(
        "document", "hourly", "map<string, array<variant>>"
    )
    units = variant.get_variant_field(
        "document", "hourly_units", "map<string, variant>"
    )
    return with_optimizer_barrier(
        lists=map_filter(arrays, lambda _, entries: entries.isNotNull()),
        units=transform_values(units, lambda _, unit: variant.text(unit)),
    )


def _raw_entries() -> Column:
    def build_hour_object(_: Column, index: Column) -> Column:
        in_bounds_arrays = map_filter("lists", lambda _, entries: size(entries) > index)
        values = transform_values(in_bounds_arrays, lambda _, entries: entries[index])
        return to_variant_object(values)

    return transform("lists.time", build_hour_object)


def _explode_timed_entries(payloads_df: DataFrame, entries: Column) -> DataFrame:
    """Return one row per ``entry`` with an integer time. Entries are numbered before filtering."""
    epoch_seconds = variant.variant_to_long(col("entry.time"))
    return (
        payloads_df.select("*", posexplode(entries).alias("entry_index", "entry"))
        .filter(epoch_seconds.isNotNull())
        .withColumns(
            {"entry_no": col("entry_index") + 1, "valid_at": from_epoch(epoch_seconds)}
        )
    )
