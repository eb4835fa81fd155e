"""Build the star schema's dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    day,
    hour,
    isnull,
    length,
    lit,
    month,
    substring,
    when,
    year,
)

from envspark.functions.clock import weekday_name
from envspark.functions.expressions import (
    null_as_false,
    nan_as_null,
    nearest_int,
    sum_or_zero,
)
from envspark.operators.keys import with_dense_key
from envspark.schemas import FACT, FLAGS, FOREIGN_KEYS, STAR_TABLES

MAX_NAME_LENGTH = 100


def build_datetime_dimension(staging: DataFrame, key_offset: int = 0) -> DataFrame:
    """Return distinct local timestamps with calendar fields and surrogate keys in time order."""
    time_column = "timestamp_local"
    timestamps = staging.select(col("date").alias(time_column)).distinct()
    return with_dense_key(
        timestamps, "datetime_id", time_column, key_offset
    ).withColumns(
        {
            "year": year(time_column),
            "month": month(time_column),
            "day": day(time_column),
            "hour": hour(time_column),
            "weekday": weekday_name(time_column),
        }
    )


def build_location_dimension(locations: DataFrame, key_offset: int = 0) -> DataFrame:
    """Return registered sites with long names truncated and surrogate keys in site id order."""
    sites = locations.select(
        "location_id",
        nan_as_null("latitude").alias("latitude"),
        nan_as_null("longitude").alias("longitude"),
        substring("location_name", 1, MAX_NAME_LENGTH).alias("location_name"),
        null_as_false(length("location_name") > MAX_NAME_LENGTH).alias("name_was_cut"),
    )
    return with_dense_key(sites, "env_id", "location_id", key_offset)


def facts(
    staging: DataFrame,
    datetime_dim: DataFrame,
    location_dim: DataFrame,
    *extra_columns: Column | str,
) -> DataFrame:
    """Build one fact row, without its surrogate key, per staging row that matches both dimensions.

    The dimensions should be materialized tables, so that Spark broadcasts them only if they are
    small and otherwise splits skewed partitions. ``extra_columns`` are appended to the output.
    """
    return (
        staging.join(
            datetime_dim.select(col("timestamp_local").alias("date"), "datetime_id"),
            "date",
        )
        .join(location_dim.select("location_id", "env_id"), "location_id")
        .withColumnRenamed("pm2_5", "pm25")
        .withColumn("us_aqi", nearest_int("us_aqi"))
        .withColumns({flag: col(flag) == 1 for flag in FLAGS})
        .select(*STAR_TABLES[FACT].names[1:], *extra_columns)
    )


def audit_foreign_key(
    foreign_key: str, key_counts: DataFrame, dimension: DataFrame, on: str
) -> DataFrame:
    """Return one row describing a fact table foreign key, with its orphan row and key counts.

    ``key_counts`` must have one row per value of the ``on`` column, with its row ``count``.
    """
    dimension_keys = dimension.select(on, lit(True).alias("is_known"))
    is_orphan = isnull("is_known")
    return key_counts.join(dimension_keys, on, "left").agg(
        lit(f"{FACT}_{foreign_key}_fkey").alias("constraint_name"),
        lit(FACT).alias("table_name"),
        lit(foreign_key).alias("column_name"),
        lit(FOREIGN_KEYS[foreign_key]).alias("foreign_table"),
        lit(foreign_key).alias("foreign_column"),
        sum_or_zero("count").alias("checked_rows"),
        sum_or_zero(when(is_orphan, col("count"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
