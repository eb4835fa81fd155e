"""Jobs that validate, flatten and trim forecast service responses."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    date_add,
    least,
    lit,
    size,
    when,
)

from envspark.functions.clock import day_of
from envspark.operators.cleaning import deduplicate_with_counts, distinct_hours
from envspark.operators.reshape import union_all
from envspark.schemas import (
    AIR,
    AIR_FEED_LAST_DAY,
    FEEDS,
    FORECAST_DAYS,
    RUN_KEYS,
    WEATHER,
    Feed,
)
from envspark.sinks.files import quarantine, write_csv, write_parquet
from envspark.sources.responses import (
    STATUS_OK,
    extract_hours,
    step_count,
    find_invalid_responses,
    with_status,
)
from envspark.sources.tables import read_responses, read_split_hours
from envspark.workspace import run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)


def extract_weather_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten weather and soil responses to local-time hourly rows, staged as CSV ``weather_soil``."""
    return _extract_feed(
        spark, data_dir, WEATHER, resolve_output_folder(spark, output_dir)
    )


def extract_air_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten air and pollen responses to local-time hourly rows, staged as CSV ``air_quality_pollen``."""
    return _extract_feed(spark, data_dir, AIR, resolve_output_folder(spark, output_dir))


def _extract_feed(
    spark: SparkSession, data_dir: str, feed: Feed, folder: str
) -> DataFrame:
    responses = read_responses(spark, data_dir, feed)
    hourly_df = extract_hours(responses, feed)
    row_count, _ = run_concurrently(
        spark,
        lambda: write_csv(hourly_df, folder, feed.export_name),
        lambda: quarantine(
            find_invalid_responses(responses, feed), folder, feed.responses_table
        ),
    )
    log.info("Extracted %d %s rows to %s", row_count, feed.name, feed.export_name)
    return hourly_df


def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the validation status of each distinct raw response and quarantine invalid ones."""
    folder = resolve_output_folder(spark, output_dir)
    validation_tasks = [
        partial(_validate_responses, read_responses(spark, data_dir, f), f, folder)
        for f in FEEDS
    ]
    return union_all(run_concurrently(spark, *validation_tasks))


def _validate_responses(responses: DataFrame, feed: Feed, folder: str) -> DataFrame:
    quarantine(find_invalid_responses(responses, feed), folder, feed.responses_table)
    measure_values = concat(*(f"hourly.{measure}" for measure in feed.measures))
    missing_count = size(
        F.filter(measure_values, lambda value: value.isNull() | value.isNaN())
    )
    is_ok = col("status") == STATUS_OK
    validation_df = with_status(responses, feed).select(
        lit(feed.name).alias("feed"),
        *RUN_KEYS,
        "status",
        when(is_ok, step_count().cast("int")).alias("step_count"),
        when(is_ok, missing_count.cast("bigint")).alias("missing_values"),
    )
    return deduplicate_with_counts(validation_df).select(
        "feed",
        *RUN_KEYS,
        col("copies").alias("deliveries"),
        "status",
        "step_count",
        "missing_values",
    )


def request_window_trim(
    spark: SparkSession,
    data_dir: str,
    air_last_day: date = AIR_FEED_LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Trim each run to its request window (run date plus seven days) and count kept and dropped rows.

    The air feed's window ends no later than ``air_last_day``.
    """
    folder = resolve_output_folder(spark, output_dir)
    summaries = run_concurrently(
        spark,
        lambda: _trim_to_window(
            read_split_hours(spark, data_dir, WEATHER), WEATHER, None, folder
        ),
        lambda: _trim_to_window(
            read_split_hours(spark, data_dir, AIR), AIR, air_last_day, folder
        ),
    )
    return union_all(summaries)


def _trim_to_window(
    hours: DataFrame, feed: Feed, last_day: date | None, folder: str
) -> DataFrame:
    day, start = day_of("date"), day_of("run_at")
    end = least(date_add(start, FORECAST_DAYS), lit(last_day))
    in_window = day.between(start, end)
    deduplicated_df = distinct_hours(hours)
    write_parquet(
        deduplicated_df.filter(in_window), folder, f"trimmed_{feed.hours_table}"
    )

    in_window_date = when(in_window, col("date"))
    return deduplicated_df.groupBy(
        lit(feed.name).alias("feed"),
        *RUN_KEYS,
        start.alias("window_start"),
        end.alias("window_end"),
    ).agg(
        count_if(day < start).alias("early_rows"),
        count_if((day >= start) & (day > end)).alias("beyond_rows"),
        count_if(in_window).alias("kept_rows"),
        F.min(in_window_date).alias("first_kept"),
        F.max(in_window_date).alias("last_kept"),
    )
