"""Streaming jobs over hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
    window,
)

from envspark.functions.expressions import count_nulls
from envspark.functions.scores import DEFAULT_RULES
from envspark.operators.cleaning import distinct_hours
from envspark.operators.latest import newest_per_hour
from envspark.operators.scoring import add_flags
from envspark.schemas import (
    AIR,
    AIR_FLAGS,
    AIR_ALERT_STATE_SCHEMA,
    BEST_FLAG,
    FLAGS,
    RUN_KEYS,
    RUN_HOUR_KEYS,
    SCORES,
    SITE_HOUR_KEYS,
    WEATHER,
    WEATHER_FLAGS,
)
from envspark.sinks.committed import BY_FORECAST_WEEK, BY_RUN_WEEK, CommittedTable
from envspark.streaming.ledger import read_run_rows, open_run_ledger
from envspark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    with_cached_batch,
    make_changelog_handler,
)
from envspark.workspace import run_concurrently, resolve_output_folder

MONITOR_WINDOW_DURATION = "24 hours"
MONITOR_SLIDE_DURATION = "6 hours"


def stream_current_air_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of the latest air forecast for each location and hour."""
    output_path = resolve_output_folder(spark, output_dir)
    hours_df = pace.read(spark, data_dir, AIR.hours_table)
    table = CommittedTable(
        spark,
        f"{output_path}/current_air",
        AIR.hours_schema,
        BY_FORECAST_WEEK,
        newest_per_hour,
    )
    pace.run(
        hours_df,
        make_changelog_handler(table),
        f"{output_path}/checkpoints/current_air",
    )
    return table.read().select(*SITE_HOUR_KEYS, "run_at", "date", *AIR.measures)


def stream_poor_air_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Raise, continue or clear an hour's poor-air alert by comparing its two latest runs."""
    output_path = resolve_output_folder(spark, output_dir)
    readings_df = (
        pace.read(spark, data_dir, AIR.hours_table)
        .select(*RUN_HOUR_KEYS, "us_aqi")
        .dropna()
    )
    table = CommittedTable(
        spark,
        f"{output_path}/air_verdicts",
        AIR_ALERT_STATE_SCHEMA,
        BY_FORECAST_WEEK,
        _resolve_alert_state,
    )
    null_previous_cols = dict.fromkeys(
        ("previous_run_at", "previous_us_aqi"), lit(None)
    )
    updates_df = readings_df.withColumns(null_previous_cols)
    pace.run(
        updates_df,
        make_changelog_handler(table),
        f"{output_path}/checkpoints/air_verdicts",
    )
    return table.read().filter(isnotnull("alert"))


def _resolve_alert_state(verdicts: DataFrame) -> DataFrame:
    """Keep each hour's two latest readings, even without an alert, as a later run may raise one."""
    latest_df = verdicts.select(*RUN_HOUR_KEYS, "us_aqi")
    previous_df = verdicts.select(
        "location_id", "previous_run_at", "valid_at", "previous_us_aqi"
    )
    recency_rank = row_number().over(
        Window.partitionBy(*SITE_HOUR_KEYS).orderBy(desc("run_at"))
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("age") == rank, col(column)))

    is_poor = DEFAULT_RULES.is_poor_air("us_aqi")
    was_poor = DEFAULT_RULES.is_poor_air("previous_us_aqi")
    alert = (
        when(is_poor & was_poor, "continuing")
        .when(is_poor, "raised")
        .when(was_poor, "cleared")
    )
    return (
        distinct_hours(latest_df.union(previous_df.dropna()))
        .withColumn("age", recency_rank)
        .filter(col("age") <= 2)
        .groupBy(*SITE_HOUR_KEYS)
        .agg(
            get_value_at_rank(1, "run_at").alias("run_at"),
            get_value_at_rank(1, "us_aqi").alias("us_aqi"),
            get_value_at_rank(2, "run_at").alias("previous_run_at"),
            get_value_at_rank(2, "us_aqi").alias("previous_us_aqi"),
        )
        .withColumn("alert", alert)
    )


def stream_merge_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally join both feeds on run and UTC timestamp, storing each scored hour once.

    Each side is scored on arrival, so only its score and flags are buffered until the other arrives.
    Unmatched rows are kept in the same table, so one commit covers all of a batch's changes.
    A ledger tracks previously seen runs; only those are looked up in the table.
    """
    output_path = resolve_output_folder(spark, output_dir)
    partial_hours_df = _union_scored_feeds(
        pace.read(spark, data_dir, WEATHER.hours_table),
        pace.read(spark, data_dir, AIR.hours_table),
    )
    schema = add_flags(partial_hours_df, [BEST_FLAG]).schema
    table = CommittedTable(spark, f"{output_path}/scored_hours", schema, BY_RUN_WEEK)
    ledger = open_run_ledger(spark, f"{output_path}/scored_runs")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs_df = batch_df.select(*RUN_KEYS).distinct()
        seen_runs_df = read_run_rows(ledger, runs_df)
        updates_df = _merge_partial_hours(read_run_rows(table, seen_runs_df), batch_df)
        run_concurrently(
            spark,
            lambda: ledger.append_once(runs_df.subtract(seen_runs_df), batch_id),
            lambda: table.append_once(add_flags(updates_df, [BEST_FLAG]), batch_id),
        )
        run_concurrently(spark, ledger.compact, table.compact)

    pace.run(
        partial_hours_df,
        with_cached_batch(merge_batch),
        f"{output_path}/checkpoints/scored_hours",
    )
    matched_df = table.read().filter(col("has_weather") & col("has_air"))
    return matched_df.select(*RUN_HOUR_KEYS, "date", *SCORES, *FLAGS)


def _union_scored_feeds(weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
    """Compute each feed's own score and flags, then union both feeds into one schema."""
    weather_df = weather_df.withColumn(
        "planting_readiness", DEFAULT_RULES.planting_readiness()
    )
    scored_weather_df = add_flags(weather_df, WEATHER_FLAGS).select(
        *RUN_HOUR_KEYS,
        lit(True).alias("has_weather"),
        "date",
        "planting_readiness",
        *WEATHER_FLAGS,
    )
    air_df = air_df.withColumn("allergy_risk", DEFAULT_RULES.allergy_risk())
    scored_air_df = add_flags(air_df, AIR_FLAGS).select(
        *RUN_HOUR_KEYS, lit(True).alias("has_air"), "allergy_risk", *AIR_FLAGS
    )
    return scored_weather_df.unionByName(scored_air_df, allowMissingColumns=True)


def _merge_partial_hours(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Merge stored and incoming rows, returning only hours that gain a previously missing feed."""

    def is_first_seen(feed_flag: str) -> Column:
        return bool_and(when(col(feed_flag), col("is_new")))

    merged_cols = [
        F.max(name).alias(name)
        for name in batch_df.columns
        if name not in RUN_HOUR_KEYS
    ]
    has_new_feed = is_first_seen("has_weather") | is_first_seen("has_air")
    return (
        stored_df.select(*batch_df.columns, lit(False).alias("is_new"))
        .unionByName(batch_df.withColumn("is_new", lit(True)))
        .groupBy(*RUN_HOUR_KEYS)
        .agg(*merged_cols, has_new_feed.alias("has_advanced"))
        .filter("has_advanced")
    )


def stream_weather_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor weather row, null and flag counts over a 24-hour sliding window on run time."""
    output_path = resolve_output_folder(spark, output_dir)
    metrics_df = (
        pace.read(spark, data_dir, WEATHER.hours_table)
        .withColumn("missing_cells", count_nulls(WEATHER.measures))
        .groupBy(window("run_at", MONITOR_WINDOW_DURATION, MONITOR_SLIDE_DURATION))
        .agg(
            count("*").alias("row_count"),
            F.sum("missing_cells").alias("missing_cells"),
            *(
                count_if(DEFAULT_RULES.raises(flag)).alias(
                    flag.replace("_flag", "_rows")
                )
                for flag in WEATHER_FLAGS
            ),
        )
        .select(col("window.start").alias("period_start"), "*")
        .drop("window")
    )
    table = CommittedTable(spark, f"{output_path}/weather_quality", metrics_df.schema)

    # Four windows a day are few enough to keep in the state store and rewrite after every batch.
    def overwrite_metrics(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df)

    pace.run(
        metrics_df,
        overwrite_metrics,
        f"{output_path}/checkpoints/weather_quality",
        output_mode="complete",
    )
    return table.read()
