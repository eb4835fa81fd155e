"""Read input tables from a data directory, each stored as ``<name>.parquet``.

The path is a file or a directory, optionally partitioned by an extra column such as the run date.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from envspark.filesystem import escape_glob
from envspark.functions.expressions import nan_as_null
from envspark.operators.skew import estimate_partition_count
from envspark.schemas import INPUT_TABLES, MEASURES, Feed
from envspark.session import clone_session

# By default, file streams ignore files a week older than the latest. Late files must not be skipped.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns without modifying their values."""
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's declared columns as a file stream, replacing NaN with null."""
    schema = INPUT_TABLES[name]
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream only accepts a single file through a glob pattern, hence the braces.
    stream_df = reader.parquet(
        f"{escape_glob(data_dir)}/{{{name}.parquet}}", recursiveFileLookup=True
    )
    return replace_nan_with_null(stream_df)


def read_hours(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's archived hourly rows, replacing NaN with null."""
    return replace_nan_with_null(read_table(spark, data_dir, feed.hours_table))


def read_split_hours(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Run :func:`read_hours` with partitions sized by row count, for jobs that shuffle every row.

    A task that writes a wide shuffle buffers all its rows, and a default-sized split holds
    many millions of them. Parquet row groups are never split.
    """
    num_partitions = estimate_partition_count(
        spark, read_table(spark, data_dir, feed.hours_table).count()
    )
    # Split size is a session-level setting, and a file scan uses the session that created it.
    reader_session = clone_session(
        spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
    )
    view_name = f"{feed.hours_table}_{uuid4().hex}"
    read_hours(reader_session, data_dir, feed).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's landed responses."""
    return read_table(spark, data_dir, feed.responses_table)


def read_json_responses(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's responses from JSON Lines instead of Parquet, failing on malformed lines."""
    return spark.read.schema(feed.responses_schema).json(path, mode="FAILFAST")


def read_payloads(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Read the raw JSON payloads, optionally filtered to one feed."""
    payloads_df = read_table(spark, data_dir, "api_payloads")
    return payloads_df.where(col("feed") == feed.name) if feed else payloads_df


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations table. It can grow, so Spark broadcasts it only while it is small."""
    return read_table(spark, data_dir, "locations")


def read_measure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog rows for known measures: at most 26, so safe to collect or broadcast."""
    catalog_df = read_table(spark, data_dir, "variable_catalog")
    return replace_nan_with_null(catalog_df.where(col("variable").isin(*MEASURES)))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_as_null(name) for name in double_cols})


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as those a report shows even without data.

    Passing the rows through Arrow embeds them in the query plan, so no Python worker is needed.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
