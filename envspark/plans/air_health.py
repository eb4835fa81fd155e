"""Air quality and allergy reports based on the current air forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    greatest,
    isnotnull,
    lit,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from envspark.functions.clock import HOUR, interval, week_of
from envspark.functions.expressions import (
    as_flag,
    round_for_comparison,
    name_at_index,
    argmax_name,
)
from envspark.functions.scores import DEFAULT_RULES
from envspark.operators.merge import join_feeds
from envspark.operators.reshape import (
    aggregate_columns,
    unpivot_by_index,
    fill_missing_groups,
)
from envspark.operators.series import PartialAggregate, sessionize, rolling_means
from envspark.plans.inputs import read_current_hours, read_site_names, with_local_day
from envspark.schemas import (
    AIR,
    POLLENS,
    SITE_DAY_KEYS,
    SITE_HOUR_KEYS,
    SUB_INDICES,
    WEATHER,
)

EXPOSURE_HOURS = {"pm2_5": 24, "ozone": 8}


def allergy_alert_episodes(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 3
) -> DataFrame:
    """Sessionize each site's respiratory risk hours into episodes with a start, end and peak."""
    episodes = sessionize(
        _read_current_allergy_risk(spark, data_dir).filter(
            DEFAULT_RULES.raises("respiratory_risk_flag")
        ),
        continues=lambda gap: gap <= interval(max_gap_hours * HOUR),
        totals={
            "alert_hours": PartialAggregate(F.sum, lit(1)),
            "peak_risk": PartialAggregate(F.max, col("allergy_risk")),
            "peak_at": PartialAggregate(
                F.min, struct(-round_for_comparison("allergy_risk"), "valid_at")
            ),
            "poor_air_hours": PartialAggregate(
                F.sum, as_flag(DEFAULT_RULES.raises("poor_air_quality_flag"))
            ),
        },
    )
    return episodes.withColumn("peak_at", col("peak_at.valid_at"))


def worst_allergy_sites_daily(
    spark: SparkSession, data_dir: str, sites: int = 10
) -> DataFrame:
    """Return the top sites for each day, ranked by peak allergy risk."""
    rank_window = Window.partitionBy("local_day").orderBy(
        round_for_comparison("peak_risk").desc(), desc("risk_hours"), "location_id"
    )
    # Spark applies the rank limit within each task before shuffling by day.
    return (
        with_local_day(_read_current_allergy_risk(spark, data_dir))
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.max("allergy_risk").alias("peak_risk"),
            count_if(DEFAULT_RULES.raises("respiratory_risk_flag")).alias("risk_hours"),
        )
        .filter(isnotnull("peak_risk"))
        .withColumn("site_rank", row_number().over(rank_window))
        .filter(col("site_rank") <= sites)
        .join(read_site_names(spark, data_dir), "location_id", "left")
        .select(
            "local_day",
            "site_rank",
            "location_id",
            "location_name",
            "peak_risk",
            "risk_hours",
        )
    )


def weekly_pollen_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pollen species at each site by their weekly peak."""

    def build_weekly_aggregates(column_name: str) -> list[Column]:
        grains = col(column_name)
        peak_sort_key = when(grains.isNotNull(), struct(-grains, "valid_at"))
        return [
            count(grains).alias("hour_count"),
            avg(grains).alias("avg_grains"),
            F.max(grains).alias("peak_grains"),
            min_by("valid_at", peak_sort_key).alias("peak_at"),
        ]

    site_week_keys = ["location_id", "week_start"]
    species_by_column = {pollen: pollen.removesuffix("_pollen") for pollen in POLLENS}
    hourly_df = (
        read_current_hours(spark, data_dir, AIR)
        .withColumnsRenamed(species_by_column)
        .withColumn("week_start", week_of("date"))
    )
    rank_window = Window.partitionBy(*site_week_keys).orderBy(
        desc("peak_grains"), "species"
    )
    return (
        aggregate_columns(
            hourly_df,
            list(species_by_column.values()),
            build_weekly_aggregates,
            "species",
            by=site_week_keys,
        )
        .filter(col("hour_count") > 0)
        .withColumn("species_rank", row_number().over(rank_window))
    )


def dominant_pollutant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours by site and dominant pollutant, and those where AQI differs from the max sub-index."""
    dominant_pollutant = argmax_name(
        {index.removeprefix("us_aqi_"): index for index in SUB_INDICES}
    )
    max_sub_index = greatest(*SUB_INDICES)
    return (
        read_current_hours(spark, data_dir, AIR)
        .groupBy(
            "location_id",
            coalesce(dominant_pollutant, lit("unknown")).alias("pollutant"),
        )
        .agg(
            count("*").alias("hour_count"),
            count_if(DEFAULT_RULES.raises("poor_air_quality_flag")).alias(
                "poor_air_hours"
            ),
            F.max(max_sub_index).alias("peak_sub_index"),
            count_if(col("us_aqi") != max_sub_index).alias("mismatch_hours"),
        )
    )


def rolling_air_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's trailing 24-hour PM2.5 and 8-hour ozone means."""
    return rolling_means(read_current_hours(spark, data_dir, AIR), EXPOSURE_HOURS)


def weather_air_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every weather and soil variable with every air and pollen variable.

    Each task computes partial aggregates for the 133 variable pairs, and only those
    aggregates are shuffled.
    """
    weather = read_current_hours(spark, data_dir, WEATHER)
    air = read_current_hours(spark, data_dir, AIR)
    joined_df = join_feeds(weather, air, SITE_HOUR_KEYS)
    weather_long_df = unpivot_by_index(
        joined_df, AIR.measures, WEATHER.measures, "i", "x"
    )
    # Spark's `corr` raises on a constant column in ANSI mode, so compute the coefficient explicitly.
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        unpivot_by_index(weather_long_df, ["i", "x"], AIR.measures, "j", "y")
        .groupBy("i", "j")
        .agg(
            name_at_index(WEATHER.measures, "i").alias("weather_variable"),
            name_at_index(AIR.measures, "j").alias("air_variable"),
            count("*").alias("pair_count"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .drop("i", "j")
    )
    all_pairs_df = fill_missing_groups(
        correlations, weather_variable=WEATHER.measures, air_variable=AIR.measures
    )
    return all_pairs_df.fillna(0, "pair_count")


def _read_current_allergy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_current_hours(spark, data_dir, AIR).withColumn(
        "allergy_risk", DEFAULT_RULES.allergy_risk()
    )
