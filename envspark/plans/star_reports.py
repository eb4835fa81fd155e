"""Reports on the star schema's facts, covering all runs of registered sites, including duplicates.

Given the ``schema`` of a loaded warehouse, reports read its tables. Otherwise they derive the same
facts directly from the archive, since they need no surrogate keys, and count duplicates without
materializing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit

from envspark.functions.clock import day_of, format_year_month, weekday_name
from envspark.functions.expressions import alias_columns
from envspark.operators.merge import score_distinct_hours
from envspark.operators.scoring import score_means, partial_score_aggregates
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import DIM_DATETIME, DIM_LOCATION, FACT
from envspark.sources.tables import read_locations


def star_calendar_rollup(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Report scores and risk hours per site by day, with monthly and overall subtotals."""
    periods = {
        "day": col("day").cast("string"),
        "month": format_year_month("day"),
        "all": lit("all"),
    }
    daily_df = _aggregate_facts_by_site(spark, data_dir, schema, day=day_of("date"))
    return (
        daily_df.withColumns(periods)
        .unpivot(daily_df.drop("day").columns, list(periods), "level", "period")
        .groupBy("location_id", "period", "level")
        .agg(
            F.sum("facts").alias("fact_rows"),
            *score_means(),
            F.sum("best").alias("best_overall_rows"),
            F.sum("at_risk").alias("respiratory_risk_rows"),
        )
    )


def star_weekday_hour_profile(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Report which weekdays and hours usually have the best conditions in each time zone."""
    return (
        _aggregate_facts_by_site(
            spark, data_dir, schema, weekday=weekday_name("date"), hour=hour("date")
        )
        .fillna({"timezone": "unknown"})
        .groupBy("timezone", "weekday", "hour")
        .agg(
            F.sum("facts").alias("fact_rows"),
            count("*").alias("site_count"),
            (F.sum("best") / F.sum("facts")).alias("best_share"),
            *score_means(),
        )
    )


def _aggregate_facts_by_site(
    spark: SparkSession, data_dir: str, schema: str | None, **group_by: Column
) -> DataFrame:
    """Return additive fact totals per registered site and ``group_by``, with the site's ``timezone``.

    Facts are aggregated before the join to locations, so a high-volume site can't skew it.
    """
    if schema:
        facts_df = _read_joined_facts(spark, schema).withColumn("copies", lit(1))
    else:
        facts_df = score_distinct_hours(*read_archived_feeds(spark, data_dir))
    copies = col("copies")
    totals_df = facts_df.groupBy("location_id", *alias_columns(group_by)).agg(
        F.sum(copies).alias("facts"),
        F.sum(col("best_overall_day_flag").cast("int") * copies).alias("best"),
        F.sum(col("respiratory_risk_flag").cast("int") * copies).alias("at_risk"),
        *partial_score_aggregates(copies),
    )
    timezones_df = read_locations(spark, data_dir).select("location_id", "timezone")
    return totals_df.join(timezones_df, "location_id")


def _read_joined_facts(spark: SparkSession, schema: str) -> DataFrame:
    return (
        spark.table(f"{schema}.{FACT}")
        .join(spark.table(f"{schema}.{DIM_LOCATION}"), "env_id")
        .join(spark.table(f"{schema}.{DIM_DATETIME}"), "datetime_id")
        .withColumnRenamed("timestamp_local", "date")
    )
