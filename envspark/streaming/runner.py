"""Helpers for reading streams and running ``foreachBatch`` queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from envspark.sinks.committed import CommittedTable
from envspark.sources.tables import stream_table

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes the available files and stops. With an ``interval`` such as
    '1 minute' it keeps polling for new files. ``files_per_batch`` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        checkpoint_dir: str,
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to ``handler`` until the query finishes or fails.

        An interrupted batch is replayed on restart, so the handler must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.foreachBatch(handler)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = TriggerConfig()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to cache each micro-batch, so reusing it does not reread the source files."""

    def cached_handler(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return cached_handler


def make_changelog_handler(table: CommittedTable) -> BatchHandler:
    """Return a handler that reduces each batch with ``table.resolve`` and appends it to the changelog."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(table.resolve(batch_df), batch_id)
        table.compact()

    return write_batch
