"""Forecast upsert and archive retention jobs. Each change is one atomic commit."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from envspark.operators.latest import keep_runs, get_latest_runs, newest_per_hour
from envspark.operators.upsert import (
    mark_initial_load,
    get_hour_upserts,
    get_site_upserts,
    newest_per_site,
)
from envspark.schemas import AIR, RUN_KEYS, SITE_HOUR_KEYS, WEATHER
from envspark.sinks.committed import BY_FORECAST_WEEK, CommittedTable
from envspark.sinks.files import quarantine, write_parquet
from envspark.sources.responses import extract_hours, find_invalid_responses
from envspark.sources.tables import read_hours, read_responses, read_table
from envspark.workspace import (
    run_concurrently,
    resolve_output_folder,
    write_scratch_table,
)

log = logging.getLogger(__name__)


def current_forecast_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new weather responses into the current forecast, keeping the latest run per hour.

    The table is initialized from the archive. Only changed hours are written.
    """
    folder = resolve_output_folder(spark, output_dir)
    initial_df = mark_initial_load(
        newest_per_hour(read_hours(spark, data_dir, WEATHER))
    )
    table = CommittedTable(
        spark,
        f"{folder}/current_weather",
        initial_df.schema,
        BY_FORECAST_WEEK,
        newest_per_hour,
    )

    def get_upserts(batch_df: DataFrame) -> DataFrame:
        return get_hour_upserts(
            table.read(BY_FORECAST_WEEK.values_in(batch_df)), batch_df
        )

    return _refresh_table(
        table, initial_df, read_responses(spark, data_dir, WEATHER), get_upserts, folder
    )


def site_forecast_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored weather forecast for sites that have a newer run.

    The table is initialized from each site's latest archived run. Unchanged sites aren't rewritten.
    """
    folder = resolve_output_folder(spark, output_dir)
    hourly_df = read_hours(spark, data_dir, WEATHER)
    latest_df = keep_runs(hourly_df, get_latest_runs(hourly_df))
    initial_df = mark_initial_load(
        latest_df.select(*SITE_HOUR_KEYS, "run_at", "date", *WEATHER.measures)
    )
    table = CommittedTable(
        spark, f"{folder}/site_weather", initial_df.schema, resolve=newest_per_site
    )

    def get_upserts(batch_df: DataFrame) -> DataFrame:
        return get_site_upserts(table.changes(), batch_df)

    return _refresh_table(
        table, initial_df, read_responses(spark, data_dir, WEATHER), get_upserts, folder
    )


def _refresh_table(
    table: CommittedTable,
    start: DataFrame,
    responses_df: DataFrame,
    get_upserts: Callable[[DataFrame], DataFrame],
    folder: str,
) -> DataFrame:
    batch_df, *_ = run_concurrently(
        table.spark,
        lambda: write_scratch_table(extract_hours(responses_df, WEATHER)),
        lambda: quarantine(
            find_invalid_responses(responses_df, WEATHER),
            folder,
            WEATHER.responses_table,
        ),
        lambda: table.append_once(start, batch=0),
    )
    table.append(get_upserts(batch_df))
    table.compact()
    return table.read()


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    runs_per_site: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a stored copy of the air archive and retain only each site's latest runs.

    The full copy is deleted after the report is written. An already compacted table is left
    unchanged. Superseded versions written by earlier calls are logged but never deleted.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = CommittedTable(spark, f"{folder}/air_archive", AIR.hours_schema)
    is_new = not table.commits
    table.append_once(read_table(spark, data_dir, AIR.hours_table), batch=0)
    before_df = table.read()
    # Spark applies the rank limit within each task before shuffling runs by site.
    recency_rank = row_number().over(
        Window.partitionBy("location_id").orderBy(desc("run_at"))
    )
    ranked_df = before_df.select(*RUN_KEYS).distinct().withColumn("age", recency_rank)
    retained_df = keep_runs(
        before_df, write_scratch_table(ranked_df.filter(col("age") <= runs_per_site))
    )
    if is_new or retained_df.count() < before_df.count():
        table.replace(retained_df)
    report_df = write_parquet(
        _build_retention_report(before_df, table.read()), folder, "retention_report"
    )
    table.expire()
    for superseded_version in table.superseded():
        log.info("%s holds no current rows and can be removed", superseded_version)
    return report_df


def _build_retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    before_stats_df = before.groupBy("location_id").agg(
        count_distinct("run_at").alias("runs_before"), count("*").alias("rows_before")
    )
    after_stats_df = after.groupBy("location_id").agg(
        count_distinct("run_at").alias("runs_kept"),
        count("*").alias("rows_kept"),
        F.min("run_at").alias("oldest_kept_run_at"),
    )
    lost_hours_df = (
        before.select(*SITE_HOUR_KEYS)
        .distinct()
        .join(after, SITE_HOUR_KEYS, "left_anti")
        .groupBy("location_id")
        .agg(count("*").alias("hours_lost"))
    )
    return (
        before_stats_df.join(after_stats_df, "location_id", "left")
        .join(lost_hours_df, "location_id", "left")
        .fillna(0)
    )
