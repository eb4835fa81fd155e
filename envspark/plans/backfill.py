"""Resumable backfill of the cleaned archive, partitioned by run day."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from envspark import filesystem
from envspark.functions.clock import day_of, timestamp
from envspark.operators.cleaning import clean_hours
from envspark.operators.merge import count_join_pairs
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import (
    BIGINT,
    DATE,
    INT,
    RUN_KEYS,
    SCORED_HOURS_SCHEMA,
    extend_schema,
    build_schema,
)
from envspark.sinks.committed import CommittedTable
from envspark.sources.tables import create_literal_df
from envspark.workspace import run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

ROWS_PER_COMMIT = 10**10
DEFAULT_PAUSE_DAY = date(2026, 5, 15)

_TABLE_SCHEMA = extend_schema(SCORED_HOURS_SCHEMA, run_day=DATE)
_LEDGER_SCHEMA = build_schema(
    run_day=DATE, attempt=INT, run_count=BIGINT, merged_rows=BIGINT
)
_ATTEMPTS_SCHEMA = build_schema(attempt=INT, missing_days=INT)


class Backfill:
    """Backfills a cleaned table partitioned by run day, tracking completed days in a ledger.

    A day is recorded in the ledger only after its rows are written. A partition left incomplete
    by an interruption has no ledger entry, so the next attempt overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/clean_hours"
        self.ledger = CommittedTable(
            spark, f"{folder}/clean_hours_ledger", _LEDGER_SCHEMA
        )
        self.attempts = CommittedTable(
            spark, f"{folder}/clean_hours_attempts", _ATTEMPTS_SCHEMA
        )

    def run(
        self,
        weather: DataFrame,
        air: DataFrame,
        before: date = date.max,
        rows_per_commit: int = ROWS_PER_COMMIT,
    ) -> list[date]:
        """Run one backfill attempt for the missing days earlier than ``before`` and return them.

        Days are committed in batches of about ``rows_per_commit`` weather rows, which bounds
        the work lost to an interruption. If no day is missing, nothing is written.
        """
        # Safe to collect: one row per calendar day.
        daily_counts = _with_run_day(weather).groupBy("run_day").count()
        missing_days = dict(
            daily_counts.join(self.ledger.read(), "run_day", "left_anti").collect()
        )
        if not missing_days:
            return []
        attempt = self.attempts.next_batch()
        self.attempts.append(
            create_literal_df(
                self.spark, _ATTEMPTS_SCHEMA, [(attempt, len(missing_days))]
            )
        )

        pending_days = {
            day: row_count for day, row_count in missing_days.items() if day < before
        }
        for days in _batch_days(pending_days, rows_per_commit):
            self._commit(
                _filter_run_days(weather, days),
                _filter_run_days(air, days),
                days,
                attempt,
            )
            log.info(
                "Attempt %d committed %d day(s) up to %s", attempt, len(days), days[-1]
            )
        return sorted(pending_days)

    def read(self) -> DataFrame:
        """Read the cleaned table, including the ``run_day`` partition column."""
        paths = (
            [self.path] if filesystem.find(self.spark, self.path, "run_day=*") else []
        )
        return self.spark.read.schema(_TABLE_SCHEMA).parquet(*paths)

    def _commit(
        self, weather: DataFrame, air: DataFrame, days: list[date], attempt: int
    ) -> None:
        writer = (
            _with_run_day(clean_hours(weather, air))
            .hint("rebalance", "run_day")
            .write.partitionBy("run_day")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        join_counts_df = (
            _with_run_day(count_join_pairs(weather, air))
            .groupBy("run_day")
            .agg(count_distinct(*RUN_KEYS), F.sum("pairs"))
        )
        join_counts, _ = run_concurrently(
            self.spark, join_counts_df.collect, lambda: writer.parquet(self.path)
        )
        counts_by_day = {
            day: (run_count, pair_count) for day, run_count, pair_count in join_counts
        }
        entries = [(day, attempt, *counts_by_day.get(day, (0, 0))) for day in days]
        self.ledger.append(create_literal_df(self.spark, _LEDGER_SCHEMA, entries))


def resumable_backfill(
    spark: SparkSession,
    data_dir: str,
    pause_before: date = DEFAULT_PAUSE_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the cleaned archive in two attempts and report counts per run day.

    The first attempt stops at ``pause_before``. The second resumes from the persisted ledger.
    """
    backfill = Backfill(spark, resolve_output_folder(spark, output_dir))
    weather, air = read_archived_feeds(spark, data_dir)
    backfill.run(weather, air, before=pause_before)
    backfill.run(weather, air)
    written_counts = (
        backfill.read()
        .groupBy("run_day")
        .agg(
            count("*").alias("written_rows"),
            F.sum("best_overall_day_flag").alias("best_overall_hours"),
        )
    )
    return backfill.ledger.read().join(written_counts, "run_day")


def _with_run_day(df: DataFrame) -> DataFrame:
    return df.withColumn("run_day", day_of("run_at"))


def _filter_run_days(df: DataFrame, days: list[date]) -> DataFrame:
    """Filter to runs on ``days``, which must be sorted. The ``run_at`` range enables row group pruning."""
    start = datetime.combine(days[0], time.min)
    end = datetime.combine(days[-1], time.max)
    in_range = col("run_at").between(timestamp(start), timestamp(end))
    return df.filter(in_range & day_of("run_at").isin(days))


def _batch_days(row_counts: Mapping[date, int], max_rows: int) -> Iterator[list[date]]:
    batch, batch_rows = [], 0
    for day, row_count in sorted(row_counts.items()):
        if batch and batch_rows + row_count > max_rows:
            yield batch
            batch, batch_rows = [], 0
        batch.append(day)
        batch_rows += row_count
    if batch:
        yield batch
