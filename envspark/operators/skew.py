"""Joins and row expansion for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Any key outside the top 1000 holds at most 0.1% of the rows. This also caps the broadcast size.
MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 64
_SALTS_PER_TASK = 4

COPIES_PER_BLOCK = 10_000
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and bounds the rows per partition.

    Spark sizes partitions by compressed bytes, which can leave one task sorting millions of rows.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(row_count / ROWS_PER_TASK))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys with over ``COPIES_PER_BLOCK`` rows, marked for broadcast."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys = key_counts.filter(col("_rows") > COPIES_PER_BLOCK)
    return broadcast(
        hot_keys.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS).select(*keys)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
    counted_in: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys to distribute them across partitions.

    The salt is a hash of ``spread_by``, which must vary within a key. Hot keys are found by scanning
    ``left``, unless ``counted_in`` names a column of ``right`` that holds each key's row count.
    If ``tasks`` is set, the join uses at least that many partitions instead of Spark's own sizing.
    """
    if counted_in:
        key_counts = right.select(*join_keys, col(counted_in).alias("_rows"))
    else:
        key_counts = left.groupBy(*join_keys).agg(count("*").alias("_rows"))
    max_salts = lit(_SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession))
    hot_keys = broadcast(
        key_counts.filter(col("_rows") > _ROWS_PER_SALT)
        .orderBy(desc("_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *join_keys,
            least(F.ceil(col("_rows") / _ROWS_PER_SALT), max_salts).alias("_salts"),
        )
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_left = add_salt(left, pmod(xxhash64(spread_by), num_salts))
    if tasks:
        salted_left = salted_left.repartition(tasks, *join_keys, "_salt")
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, distributing large counts across tasks.

    ``copies`` must be positive.
    """
    copies = col("copies")
    remaining_copies = explode(sequence(copies, lit(1), lit(-COPIES_PER_BLOCK)))
    blocks = df.withColumn("copies", remaining_copies).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    copy_index = explode(sequence(lit(1), least(copies, lit(COPIES_PER_BLOCK))))
    return blocks.withColumn("copies", copy_index).drop("copies")
