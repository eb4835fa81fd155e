"""Gardening reports based on the current conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
)

from envspark.functions.clock import HOUR, to_fractional_units, interval
from envspark.functions.expressions import (
    alias_columns,
    round_for_comparison,
    null_as_false,
)
from envspark.functions.scores import DEFAULT_RULES, is_best_hour
from envspark.operators.reshape import fill_missing_groups
from envspark.operators.series import PartialAggregate, add_nearest_non_null, sessionize
from envspark.plans.current import current_conditions
from envspark.plans.inputs import read_site_names, with_local_day
from envspark.schemas import BEST_FLAG, FLAGS, SITE_DAY_KEYS, SITE_HOUR_KEYS
from envspark.workspace import checkpoint

READINESS_LIMITS = [55, 60, 65, 70, 75]
ALLERGY_LIMITS = [30, 40, 50, 60]


def daily_garden_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, precipitation, both scores and flagged hours per site and day."""
    return (
        with_local_day(current_conditions(spark, data_dir))
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            count("*").alias("hour_count"),
            F.min("temperature_2m").alias("min_temperature"),
            F.max("temperature_2m").alias("max_temperature"),
            F.sum("precipitation").alias("total_precipitation"),
            avg("planting_readiness").alias("avg_planting_readiness"),
            F.max("allergy_risk").alias("max_allergy_risk"),
            F.max("us_aqi").alias("max_us_aqi"),
            *(F.sum(flag).alias(flag.replace("_flag", "_hours")) for flag in FLAGS),
        )
    )


def best_planting_windows(
    spark: SparkSession, data_dir: str, min_hours: int = 3
) -> DataFrame:
    """Find windows of at least ``min_hours`` consecutive hours flagged as best overall."""
    planting_windows = sessionize(
        _read_best_hours(spark, data_dir),
        continues=lambda gap: gap == interval(HOUR),
        totals={
            "opening": PartialAggregate(F.min, struct("valid_at", "date")),
            "hour_count": PartialAggregate(F.sum, lit(1)),
            "total_readiness": PartialAggregate(F.sum, col("planting_readiness")),
            "max_allergy_risk": PartialAggregate(F.max, col("allergy_risk")),
        },
    )
    return planting_windows.filter(col("hour_count") >= min_hours).select(
        "location_id",
        "first_valid_at",
        "last_valid_at",
        col("opening.date").alias("local_start"),
        "hour_count",
        (col("total_readiness") / col("hour_count")).alias("avg_planting_readiness"),
        "max_allergy_risk",
    )


def best_days_per_site(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Return each site's top gardening days, ranked by best-hour count, then peak readiness."""
    rank_window = Window.partitionBy("location_id").orderBy(
        desc("best_hours"), round_for_comparison("peak_readiness").desc(), "local_day"
    )
    return (
        with_local_day(_read_best_hours(spark, data_dir))
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            count("*").alias("best_hours"),
            F.max("planting_readiness").alias("peak_readiness"),
            F.min("date").alias("first_best_hour"),
        )
        .select(row_number().over(rank_window).alias("day_rank"), "*")
        .filter(col("day_rank") <= days)
        .join(read_site_names(spark, data_dir), "location_id", "left")
    )


def next_good_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait time from each hour to the site's next best-overall hour."""
    source_columns = {
        "next_good_at": "valid_at",
        "next_good_local": "date",
        "next_good_readiness": "planting_readiness",
    }
    is_best = col(BEST_FLAG) == 1
    next_good_columns = {
        name: when(is_best, col(source)) for name, source in source_columns.items()
    }
    hourly_df = add_nearest_non_null(
        current_conditions(spark, data_dir),
        "valid_at",
        next_good_columns,
        from_later=True,
    )
    wait_hours = to_fractional_units(HOUR, col("next_good_at") - col("valid_at"))
    return hourly_df.select(
        *SITE_HOUR_KEYS, *next_good_columns, wait_hours.alias("wait_hours")
    )


def best_hour_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours by the combination of best-overall criteria they fail."""
    readiness = col("planting_readiness")
    allergy_risk = col("allergy_risk")
    blockers = {
        "low_readiness": ~null_as_false(readiness >= DEFAULT_RULES.best_readiness_from),
        "high_allergy": ~null_as_false(
            allergy_risk <= DEFAULT_RULES.best_allergy_up_to
        ),
        "rain": col("rain_expected_flag") == 1,
        "wind": col("high_wind_flag") == 1,
        "poor_air": col("poor_air_quality_flag") == 1,
    }
    blocker_counts = checkpoint(
        current_conditions(spark, data_dir)
        .groupBy(*alias_columns(blockers))
        .agg(
            count("*").alias("hour_count"),
            count_distinct("location_id").alias("site_count"),
            count_if(readiness.isNull() | allergy_risk.isNull()).alias(
                "unscored_hours"
            ),
        )
    )
    total_hours = blocker_counts.agg(F.sum("hour_count")).scalar()
    return blocker_counts.withColumn("hour_share", col("hour_count") / total_hours)


def best_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count best hours for each combination of readiness and allergy risk thresholds."""
    thresholds = {"min_readiness": READINESS_LIMITS, "max_allergy": ALLERGY_LIMITS}
    report = (
        with_local_day(current_conditions(spark, data_dir))
        .filter(is_best_hour(min(READINESS_LIMITS), max(ALLERGY_LIMITS)))
        .withColumn("min_readiness", explode(lit(READINESS_LIMITS)))
        .withColumn("max_allergy", explode(lit(ALLERGY_LIMITS)))
        .filter(is_best_hour(col("min_readiness"), col("max_allergy")))
        .groupBy(*thresholds, *SITE_DAY_KEYS)
        .count()
        .groupBy(*thresholds)
        .agg(
            F.sum("count").alias("best_hours"),
            count_distinct("location_id").alias("site_count"),
            count("*").alias("site_days"),
        )
    )
    return fill_missing_groups(report, **thresholds).fillna(0)


def _read_best_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_conditions(spark, data_dir).filter(col(BEST_FLAG) == 1)
