"""CSV and Parquet outputs. Each writer overwrites one named output within a job's folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from envspark.workspace import observe_metrics


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a Parquet output and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rejected rows to ``quarantine/<name>`` for inspection."""
    return write_parquet(df, folder, f"quarantine/{name}")


def write_csv(df: DataFrame, folder: str, name: str) -> int:
    """Overwrite a CSV output, with headers and empty fields for nulls, and return its row count."""
    # Cast timestamps to strings so fractional seconds are written only when nonzero.
    timestamp_columns = [
        column for column, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    formatted_df = df.withColumns(
        {column: col(column).cast("string") for column in timestamp_columns}
    )
    observed_df, metrics = observe_metrics(formatted_df, rows=count("*"))
    observed_df.write.mode("overwrite").csv(f"{folder}/{name}", header=True)
    return metrics.get["rows"]


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV output, failing on a header mismatch or malformed record."""
    return spark.read.schema(schema).csv(
        f"{folder}/{name}", header=True, enforceSchema=False, mode="FAILFAST"
    )
