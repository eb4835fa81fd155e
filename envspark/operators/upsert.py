"""Compute idempotent forecast upserts: replaying a batch produces no changes.

The ``outcome`` column records how each row was written, with 'kept' marking the initial load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from envspark.operators.latest import get_latest_runs, newest_per_hour
from envspark.schemas import RUN_KEYS, SITE_HOUR_KEYS


def mark_initial_load(rows: DataFrame) -> DataFrame:
    """Mark rows as part of a table's initial load."""
    return rows.withColumn("outcome", lit("kept"))


def get_hour_upserts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's latest row per site and hour, if new or strictly newer than the target's."""
    target_runs = target.select(*SITE_HOUR_KEYS, col("run_at").alias("stored_run_at"))
    return _filter_upserts(
        newest_per_hour(batch).join(target_runs, SITE_HOUR_KEYS, "left"),
        "inserted",
        "updated",
    )


def get_site_upserts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of each site's latest batch run, if new or strictly newer than the target's."""
    target_runs = get_latest_runs(target).withColumnRenamed("run_at", "stored_run_at")
    runs_to_upsert = _filter_upserts(
        get_latest_runs(batch).join(target_runs, "location_id", "left"),
        "added",
        "replaced",
    )
    return batch.join(runs_to_upsert, RUN_KEYS)


def newest_per_site(rows: DataFrame, version: Sequence[str] = ("run_at",)) -> DataFrame:
    """Return all rows of each site's latest version, as ranked by the ``version`` columns."""
    latest_versions = rows.groupBy("location_id").agg(
        F.max(struct(*version)).alias("version")
    )
    latest_keys = latest_versions.select("location_id", "version.*")
    return rows.join(latest_keys, latest_keys.columns, "left_semi")


def _filter_upserts(
    joined: DataFrame, insert_outcome: str, update_outcome: str
) -> DataFrame:
    is_new = isnull("stored_run_at")
    return (
        joined.filter(is_new | (col("run_at") > col("stored_run_at")))
        .withColumn("outcome", when(is_new, insert_outcome).otherwise(update_outcome))
        .drop("stored_run_at")
    )
