"""Track the runs a stream has processed, so each micro-batch reads back only the rows it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from envspark.functions.clock import timestamp, week_of
from envspark.functions.expressions import any_of
from envspark.schemas import BIGINT, RUN_KEYS, TIMESTAMP, build_schema
from envspark.sinks.committed import BY_RUN_WEEK, CommittedTable


def open_run_ledger(spark: SparkSession, path: str) -> CommittedTable:
    """Open a ledger table that stores only run keys."""
    return CommittedTable(
        spark, path, build_schema(location_id=BIGINT, run_at=TIMESTAMP), BY_RUN_WEEK
    )


def read_run_rows(table: CommittedTable, runs_df: DataFrame) -> DataFrame:
    """Read the given runs from a table partitioned by run week, scanning only their time ranges."""
    week_ranges = []
    if table.commits:
        # Collects only one row per calendar week.
        week_ranges = (
            runs_df.groupBy(week_of("run_at"))
            .agg(F.min("run_at"), F.max("run_at"))
            .collect()
        )
    range_filters = [
        col("run_at").between(*map(timestamp, bounds)) for _, *bounds in week_ranges
    ]
    pruned_df = table.read([str(week) for week, _, _ in week_ranges]).filter(
        any_of([lit(False), *range_filters])
    )
    return pruned_df.join(runs_df, RUN_KEYS, "left_semi")
