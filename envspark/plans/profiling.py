"""Data profiling jobs: distributions, missing values and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from envspark.operators.cleaning import distinct_hours
from envspark.operators.merge import deduplicate_readings, score_distinct_hours
from envspark.operators.profile import PROFILED_COLUMNS, profile_numbers, profile_text
from envspark.operators.reshape import union_all, fill_missing_groups
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import (
    AIR,
    RUN_KEYS,
    RUN_HOUR_KEYS,
    RUN_LOCAL_HOUR_KEYS,
    WEATHER,
    Feed,
)
from envspark.sources.tables import read_hours, read_split_hours, read_table

TEXT_COLUMNS = {
    "locations": ("location_name", "timezone"),
    "weather_responses": ("timezone", "error"),
    "air_responses": ("timezone", "error"),
}


def profile_merged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the merged, scored table before cleaning, with exact quartiles."""
    distinct_df = score_distinct_hours(*read_archived_feeds(spark, data_dir))
    return profile_numbers(distinct_df, PROFILED_COLUMNS, weight="copies")


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the locations and response tables."""

    def profile_table(table: str) -> DataFrame:
        profile_df = profile_text(
            read_table(spark, data_dir, table), TEXT_COLUMNS[table]
        )
        return profile_df.select(lit(table).alias("table_name"), "*")

    return union_all(map(profile_table, TEXT_COLUMNS))


def null_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per merged column, and how many are in all-null runs and can't be imputed."""
    row_weight = col("copies")
    run_nulls_df = (
        score_distinct_hours(*read_archived_feeds(spark, data_dir))
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum(row_weight).alias("run_rows"),
            *(
                F.sum(when(isnull(name), row_weight)).alias(name)
                for name in PROFILED_COLUMNS
            ),
        )
        .unpivot("run_rows", PROFILED_COLUMNS, "column_name", "run_nulls")
    )
    is_all_null = col("run_nulls") == col("run_rows")
    report_df = run_nulls_df.groupBy("column_name").agg(
        F.sum("run_rows").alias("row_count"),
        F.sum("run_nulls").alias("null_count"),
        count_if(is_all_null).alias("empty_runs"),
        F.sum(when(is_all_null, col("run_rows"))).alias("unfillable_count"),
    )
    return fill_missing_groups(report_df, column_name=PROFILED_COLUMNS).fillna(0)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's duplicate rows from joining the feeds, and hours with conflicting values.

    Each feed is counted separately and the counts are multiplied, which avoids a row-level join.
    """

    def count_rows_per_hour(feed: Feed) -> DataFrame:
        return (
            deduplicate_readings(read_hours(spark, data_dir, feed), feed)
            .groupBy(*RUN_LOCAL_HOUR_KEYS)
            .agg(
                F.sum(f"{feed.name}_copies").alias("copies"),
                count("*").alias("variants"),
            )
            .alias(feed.name)
        )

    merged_count = col("weather.copies") * col("air.copies")
    distinct_count = col("weather.variants") * col("air.variants")
    return (
        count_rows_per_hour(WEATHER)
        .join(count_rows_per_hour(AIR), RUN_LOCAL_HOUR_KEYS)
        .groupBy("location_id")
        .agg(
            F.sum(merged_count).alias("merged_rows"),
            F.sum(distinct_count).alias("distinct_rows"),
            F.sum(merged_count - distinct_count).alias("duplicate_rows"),
            count_if(distinct_count > 1).alias("conflicting_hours"),
        )
    )


def missing_value_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spans of consecutive null weather values per run, with the values before and after."""
    run_window = Window.partitionBy(*RUN_KEYS).orderBy("valid_at")

    def build_measure_struct(measure: str) -> Column:
        return struct(
            lit(measure).alias("variable"),
            isnull(measure).alias("is_missing"),
            # Gaps and islands: the running non-null count is constant in a span and identifies it.
            count(measure).over(run_window).alias("values_seen"),
            lag(measure).over(run_window).alias("earlier"),
            lead(measure).over(run_window).alias("later"),
        )

    starts_run = isnull("value_before")
    ends_run = isnull("value_after")
    span_kind = (
        when(starts_run & ends_run, "whole")
        .when(starts_run, "leading")
        .when(ends_run, "trailing")
        .otherwise("inner")
    )
    return (
        distinct_hours(read_split_hours(spark, data_dir, WEATHER))
        .withColumn("cells", array(*map(build_measure_struct, WEATHER.measures)))
        .select(*RUN_HOUR_KEYS, inline("cells"))
        .filter("is_missing")
        .groupBy(*RUN_KEYS, "variable", "values_seen")
        .agg(
            F.min("valid_at").alias("first_valid_at"),
            F.max("valid_at").alias("last_valid_at"),
            count("*").alias("missing_rows"),
            F.max("earlier").alias("value_before"),
            F.max("later").alias("value_after"),
        )
        .drop("values_seen")
        .withColumn("kind", span_kind)
    )
