"""Load and validate the star schema: staging, datetime and location dimensions, and hourly facts."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nvl

from envspark.functions.clock import timestamp
from envspark.functions.expressions import count_nulls, total
from envspark.operators import star
from envspark.operators.keys import get_max_key
from envspark.operators.merge import count_join_pairs, merge_and_score_hours
from envspark.operators.reshape import union_all
from envspark.plans.csv_staging import FINAL_EXPORT
from envspark.plans.inputs import read_archived_feeds
from envspark.reporting import format_table
from envspark.schemas import (
    DIM_DATETIME,
    DIM_LOCATION,
    FACT,
    FEEDS,
    FLAGS,
    MEASURES,
    RUN_KEYS,
    SCORES,
    STAGING,
    STAR_TABLES,
    Feed,
)
from envspark.sinks.committed import CommittedTable
from envspark.sinks.database import Database
from envspark.sinks.files import read_csv, write_csv
from envspark.sinks.incremental import IncrementalWarehouse
from envspark.sinks.warehouse import Warehouse
from envspark.sources.tables import read_hours, read_locations, read_table
from envspark.workspace import run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

DEFAULT_SCHEMA = "weather"
GROWING_SCHEMA = "weather_history"
DEFAULT_CUTOFF = datetime(2026, 5, 15)
PREVIEW_ROWS = 5


def staging_table_load(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the scored hours as CSV, load it into staging, and return control totals per run.

    A header or row count mismatch fails the job and leaves the staging table unchanged.
    """
    warehouse = _open_warehouse(spark, schema, output_dir)
    folder = warehouse.folder
    staging_schema = STAR_TABLES[STAGING]
    exported_count = write_csv(
        merge_and_score_hours(*read_archived_feeds(spark, data_dir)),
        folder,
        FINAL_EXPORT,
    )
    exported_df = read_csv(spark, folder, FINAL_EXPORT, staging_schema)
    staging_df = warehouse.replace(STAGING, exported_df, expected_rows=exported_count)
    return staging_df.groupBy(*RUN_KEYS).agg(
        count("*").alias("staged_rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sum(count_nulls([*MEASURES, *SCORES])).alias("null_cells"),
        F.sum(total(map(col, FLAGS))).alias("flags_set"),
        *(F.max(score).alias(f"max_{score}") for score in SCORES),
    )


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the star schema from the archive, validate it, and return the fact table."""
    warehouse = _rebuild_warehouse(spark, data_dir, schema, output_dir)
    _, counts, *previews = run_concurrently(
        spark,
        warehouse.check_foreign_keys,
        lambda: warehouse.reconciliation().collect(),
        *(partial(warehouse.table(name).take, PREVIEW_ROWS) for name in STAR_TABLES),
    )
    log.info("Loaded the star:\n%s", format_table(counts))
    for name, preview in zip(STAR_TABLES, previews, strict=True):
        log.info("First rows of %s:\n%s", name, format_table(preview))
    return warehouse.table(FACT)


def star_load_validation(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the star schema and reconcile row counts, reporting missing rows without raising."""
    return _rebuild_warehouse(spark, data_dir, schema, output_dir).reconciliation()


def star_column_listing(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the star schema and list every stored column with its type and value count."""
    warehouse = _rebuild_warehouse(spark, data_dir, schema, output_dir)
    return union_all(warehouse.column_listing(name) for name in STAR_TABLES)


def star_database_load(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild and validate the star schema, copy it to a database, and return the copied facts."""
    database = Database.from_environment(spark)
    warehouse = _rebuild_warehouse(spark, data_dir, schema, output_dir)
    warehouse.check_foreign_keys()
    database_tables = {
        name: database.replace_table(
            warehouse.table(name), name, split_by=table_schema.names[0]
        )
        for name, table_schema in STAR_TABLES.items()
    }
    return database_tables[FACT]


def star_dim_datetime(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild only the datetime dimension, with consecutive surrogate keys in date order.

    If an existing key changes, previously loaded facts are dropped.
    """
    dim_datetime_df = star.build_datetime_dimension(
        count_join_pairs(*read_archived_feeds(spark, data_dir))
    )
    return _open_warehouse(spark, schema, output_dir).replace_dimension(
        DIM_DATETIME, dim_datetime_df
    )


def star_dim_location(
    spark: SparkSession,
    data_dir: str,
    schema: str = DEFAULT_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild only the location dimension, and report which names were truncated.

    If an existing key changes, previously loaded facts are dropped.
    """
    dim_location_df = star.build_location_dimension(read_locations(spark, data_dir))
    _open_warehouse(spark, schema, output_dir).replace_dimension(
        DIM_LOCATION, dim_location_df
    )
    return dim_location_df


def star_foreign_key_audit(
    spark: SparkSession, data_dir: str, built_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the staged rows that would violate each foreign key without a dimension refresh.

    The datetime dimension is assumed to contain the hours of the runs before ``built_at``.
    """
    pair_counts_df = count_join_pairs(*read_archived_feeds(spark, data_dir))
    row_count = F.sum("pairs").alias("count")
    hour_counts_df = pair_counts_df.groupBy("date").agg(
        row_count, F.min("run_at").alias("first_run_at")
    )
    existing_hours_df = hour_counts_df.filter(col("first_run_at") < timestamp(built_at))
    site_counts_df = pair_counts_df.groupBy("location_id").agg(row_count)
    return star.audit_foreign_key(
        "datetime_id", hour_counts_df, existing_hours_df, on="date"
    ).union(
        star.audit_foreign_key(
            "env_id", site_counts_df, read_locations(spark, data_dir), on="location_id"
        )
    )


def star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the runs before ``cutoff``, append the rest, and count each load's facts per hour."""
    warehouse = IncrementalWarehouse(spark, resolve_output_folder(spark, output_dir))
    staging_df = merge_and_score_hours(*read_archived_feeds(spark, data_dir))
    is_before_cutoff = col("run_at") < timestamp(cutoff)
    loads = {
        1: staging_df.filter(is_before_cutoff),
        2: staging_df.filter(~is_before_cutoff),
    }
    # Submit the last load twice to simulate a retry after a lost acknowledgment.
    for load_id in (1, 2, 2):
        warehouse.add(load_id, loads[load_id], read_locations(spark, data_dir))

    def read_with_load_id(table: CommittedTable) -> DataFrame:
        return union_all(
            table.changes(load_id).withColumn("load", lit(load_id)) for load_id in loads
        )

    dim_datetime_df = read_with_load_id(warehouse.times).select(
        "timestamp_local", "datetime_id", col("load").alias("added_in_load")
    )
    count_columns = ["first_load_facts", "second_load_facts"]
    fact_counts_df = (
        read_with_load_id(warehouse.facts)
        .groupBy("datetime_id")
        .pivot("load", list(loads))
        .count()
    )
    return (
        dim_datetime_df.join(
            fact_counts_df.toDF("datetime_id", *count_columns), "datetime_id", "left"
        )
        .select(*dim_datetime_df.columns, *count_columns)
        .fillna(0, count_columns)
    )


def star_catch_up(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    schema: str = GROWING_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the star schema with new runs, late-arriving hours and newly registered sites.

    If the output folder has no star schema yet, first load the data available before ``cutoff``.
    Return the number of initially loaded and subsequently added facts per run and local hour.
    """
    warehouse = IncrementalWarehouse(spark, resolve_output_folder(spark, output_dir))
    locations_df = read_locations(spark, data_dir)
    if not warehouse.facts.commits:
        registrations_df = read_table(spark, data_dir, "site_registrations")
        new_sites_df = registrations_df.filter(
            col("registered_at") >= timestamp(cutoff)
        )
        initial_feeds = (
            _read_hours_as_of(cutoff, spark, data_dir, feed) for feed in FEEDS
        )
        warehouse.catch_up(
            *initial_feeds, locations_df.join(new_sites_df, "location_id", "left_anti")
        )
    warehouse.catch_up(*read_archived_feeds(spark, data_dir), locations_df)
    warehouse.publish(schema)

    is_first_load = col("fact_id") <= get_max_key(
        warehouse.facts.changes(batch=1), "fact_id"
    )
    return warehouse.by_hour(
        warehouse.facts.read(),
        count_if(is_first_load).alias("first_load_facts"),
        count_if(~is_first_load).alias("added_facts"),
        *(F.max(score).alias(f"max_{score}") for score in SCORES),
    )


def _read_hours_as_of(
    cutoff: datetime, spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read a feed's hourly rows archived before ``cutoff``, based on the late-arrival log."""
    hours_df = read_hours(spark, data_dir, feed).filter(
        col("run_at") < timestamp(cutoff)
    )
    late_df = read_table(spark, data_dir, "late_hours").filter(
        (col("feed") == feed.name) & (col("arrived_at") >= timestamp(cutoff))
    )
    is_in_range = col("date").between(
        *(nvl(bound, "date") for bound in ("first_date", "last_date"))
    )
    return hours_df.join(
        late_df,
        [*(hours_df[key] == late_df[key] for key in RUN_KEYS), is_in_range],
        "left_anti",
    )


def _open_warehouse(
    spark: SparkSession, schema: str, output_dir: str | None
) -> Warehouse:
    return Warehouse(spark, schema, resolve_output_folder(spark, output_dir))


def _rebuild_warehouse(
    spark: SparkSession, data_dir: str, schema: str, output_dir: str | None
) -> Warehouse:
    warehouse = _open_warehouse(spark, schema, output_dir)
    warehouse.load(
        merge_and_score_hours(*read_archived_feeds(spark, data_dir)),
        read_locations(spark, data_dir),
    )
    return warehouse
