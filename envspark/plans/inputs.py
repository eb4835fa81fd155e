"""Input readers and helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envspark.functions.clock import day_of
from envspark.operators.latest import newest_per_hour
from envspark.schemas import AIR, WEATHER, Feed
from envspark.sources.tables import read_hours, read_locations, read_responses


def read_archived_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archived hourly weather and air tables."""
    return read_hours(spark, data_dir, WEATHER), read_hours(spark, data_dir, AIR)


def read_landed_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the landed weather and air responses."""
    return read_responses(spark, data_dir, WEATHER), read_responses(
        spark, data_dir, AIR
    )


def read_current_hours(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's latest archived row for each site and UTC timestamp."""
    return newest_per_hour(read_hours(spark, data_dir, feed))


def read_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and name of each registered site."""
    return read_locations(spark, data_dir).select("location_id", "location_name")


def with_local_day(df: DataFrame) -> DataFrame:
    """Add ``local_day``, the calendar date in the site's time zone."""
    return df.withColumn("local_day", day_of("date"))
