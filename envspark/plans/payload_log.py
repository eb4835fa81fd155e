"""Jobs that load and audit the raw JSON payload log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    when,
)

from envspark.functions import variant
from envspark.functions.clock import timestamp
from envspark.functions.expressions import with_optimizer_barrier
from envspark.functions.geo import haversine_km, has_valid_coordinates, to_position
from envspark.operators.keys import get_max_key, with_dense_key
from envspark.schemas import PAYLOAD_LOG_SCHEMA
from envspark.sinks import catalog
from envspark.sinks.committed import CommittedTable
from envspark.sources import payloads
from envspark.sources.tables import read_locations, read_payloads
from envspark.workspace import resolve_output_folder

DEFAULT_LOAD_TIME = datetime(2026, 6, 15)
LOG_TABLE = "api_data"

_COORDINATE_FIELDS = ("latitude", "longitude", "elevation")


def payload_log_load(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = DEFAULT_LOAD_TIME,
    table: str = LOG_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Append new raw payloads to the ``api_data`` log table as queryable JSON, with gapless IDs.

    Previously logged payloads are skipped. Missing extraction times default to ``load_time``.
    The log is published as a SQL view, with its name given by ``table``.
    """
    log_df = _load_log(spark, data_dir, load_time, table, output_dir)
    times = variant.get_variant_field("nested_value", "hourly.time", "array<variant>")
    unit = variant.get_variant_field("nested_value", "hourly_units.temperature_2m")
    return log_df.select(
        "id",
        "payload_id",
        "extracted_at",
        isnotnull("nested_value").alias("is_json"),
        "some_value",
        array_size(times).alias("hour_count"),
        variant.text(unit).alias("temperature_unit"),
    )


def payload_site_audit(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = DEFAULT_LOAD_TIME,
    table: str = LOG_TABLE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare coordinates, elevation and time zone in logged payloads with the locations table.

    Uses the latest payload with valid coordinates for each site and feed.
    """
    log_df = _load_log(spark, data_dir, load_time, table, output_dir)
    coord_cols = {
        name: variant.number(variant.get_variant_field("nested_value", name))
        for name in _COORDINATE_FIELDS
    }
    timezone = variant.text(variant.get_variant_field("nested_value", "timezone"))
    metadata_df = log_df.select(
        "payload_id", with_optimizer_barrier(**coord_cols, timezone=timezone)
    )
    geolocated_id = when(has_valid_coordinates(), col("payload_id"))
    served_df = (
        read_payloads(spark, data_dir)
        .join(metadata_df, "payload_id")
        .groupBy("location_id", "feed")
        .agg(
            count("*").alias("payloads"),
            count(geolocated_id).alias("placed_payloads"),
            *(
                max_by(name, geolocated_id).alias(f"served_{name}")
                for name in (*_COORDINATE_FIELDS, "timezone")
            ),
        )
    )
    distance = haversine_km(
        to_position("served_latitude", "served_longitude"),
        to_position("latitude", "longitude"),
    )
    elevation_diff = col("served_elevation") - col("elevation")
    return served_df.join(
        read_locations(spark, data_dir), "location_id", "left"
    ).select(
        *served_df.columns,
        when(has_valid_coordinates() & isnotnull("served_latitude"), distance).alias(
            "distance_km"
        ),
        when(F.abs(elevation_diff) < float("inf"), elevation_diff).alias(
            "elevation_difference"
        ),
        (col("served_timezone") == col("timezone")).alias("same_timezone"),
    )


def _load_log(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime,
    table: str,
    output_dir: str | None,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    log_table = CommittedTable(spark, f"{folder}/api_data", PAYLOAD_LOG_SCHEMA)
    log_table.append(
        _build_log_entries(read_payloads(spark, data_dir), log_table.read(), load_time)
    )
    log_table.compact()
    return catalog.publish_view(log_table, table, folder)


def _build_log_entries(
    incoming_df: DataFrame, log_df: DataFrame, load_time: datetime
) -> DataFrame:
    # Sort only the IDs to assign surrogate keys, then attach the payloads with a shuffle join.
    new_ids_df = incoming_df.select("payload_id").join(
        log_df, "payload_id", "left_anti"
    )
    keys_df = with_dense_key(
        new_ids_df, "id", "payload_id", after=get_max_key(log_df, "id")
    )
    timezone = variant.text(variant.get_variant_field("document", "timezone"))
    reason = variant.text(variant.get_variant_field("document", "reason"))
    return payloads.with_document(
        incoming_df.join(keys_df.hint("merge"), "payload_id")
    ).select(
        "id",
        "payload_id",
        coalesce("extracted_at", timestamp(load_time)).alias("extracted_at"),
        coalesce(timezone, reason).alias("some_value"),
        col("document").alias("nested_value"),
    )
