"""Generate gapless surrogate keys without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from envspark.schemas import BIGINT, build_schema
from envspark.sources.tables import create_literal_df
from envspark.workspace import write_scratch_table

_OFFSETS_SCHEMA = build_schema(slice=BIGINT, shift=BIGINT)


def with_dense_key(
    df: DataFrame, key_column: str, order_by: str | None = None, after: int = 0
) -> DataFrame:
    """Prepend a sequential key column starting at ``after + 1``, ordered by ``order_by`` if given.

    Each partition is numbered independently, then offset by the preceding partitions' row counts.
    Partitions are materialized before counting, so a task retry can't move rows between them.
    """
    ordered = df.orderBy(order_by) if order_by else df
    position_columns = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    materialized = write_scratch_table(ordered.withColumns(position_columns))

    # Safe to collect: one row per partition, regardless of the row count.
    partition_stats = (
        materialized.groupBy("slice").agg(F.min("place"), count("*")).collect()
    )
    return _apply_partition_offsets(
        materialized, partition_stats, key_column, after
    ).select(key_column, *df.columns)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``slice`` (file path hash) and ``line`` (row index in file) to a file-backed table."""
    metadata = df.metadataColumn("_metadata")
    return df.withColumns(
        {"slice": xxhash64(metadata.file_path), "line": metadata.row_index}
    )


def with_key_by_file_position(df: DataFrame, key_column: str) -> DataFrame:
    """Prepend a sequential key column starting at 1, without materializing the rows.

    ``df`` can be any subset of the rows returned by :func:`with_file_position`.
    """
    # Safe to collect: one row per file.
    file_stats = df.groupBy("slice").agg(lit(1), count("*")).collect()
    file_window = Window.partitionBy("slice").orderBy("line")
    numbered = df.withColumn("place", row_number().over(file_window))
    return _apply_partition_offsets(numbered, file_stats, key_column, 0).select(
        key_column, *df.drop("slice", "line").columns
    )


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the highest assigned key, or 0 if there is none."""
    return df.agg(F.max(key_column)).first()[0] or 0


def _apply_partition_offsets(
    df: DataFrame, partition_stats: list[Row], key_column: str, after: int
) -> DataFrame:
    """Add the key as ``place`` plus an offset derived from partition starts and row counts."""
    offsets, next_key = [], after + 1
    for partition_id, start_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_key - start_position))
        next_key += row_count
    joined = df.join(
        broadcast(create_literal_df(df.sparkSession, _OFFSETS_SCHEMA, offsets)), "slice"
    )
    return joined.withColumn(key_column, col("place") + col("shift"))
