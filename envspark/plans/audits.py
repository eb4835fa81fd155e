"""Data quality audits for silent errors in the feeds and in the merge and gap-fill steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    last,
    lit,
    struct,
    when,
)

from envspark.functions.clock import DAY, SECOND, to_whole_units
from envspark.functions.expressions import (
    any_of,
    round_for_comparison,
    with_optimizer_barrier,
    null_as_false,
    name_at_index,
)
from envspark.operators.cleaning import clean_hours, distinct_hours
from envspark.operators.merge import count_feed_rows
from envspark.operators.quantiles import count_values, median_and_mad
from envspark.operators.reshape import aggregate_columns, unpivot_by_index, union_all
from envspark.operators.scoring import add_flags
from envspark.operators.skew import salted_join, estimate_partition_count
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import (
    FEEDS,
    FLAGS,
    FORECAST_DAYS,
    RUN_KEYS,
    RUN_HOUR_KEYS,
    RUN_LOCAL_HOUR_KEYS,
    WEATHER,
    Feed,
)
from envspark.sources.responses import has_succeeded
from envspark.sources.tables import (
    read_hours,
    read_locations,
    read_measure_catalog,
    read_responses,
    read_split_hours,
)
from envspark.workspace import write_scratch_table

OUTLIER_MEASURES = ("temperature_2m", "wind_speed_10m", "soil_temperature_0cm")


def feed_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours per run that the merge drops because they appear in only one feed."""
    in_weather = col("weather_rows") > 0
    in_air = col("air_rows") > 0
    is_shared = in_weather & in_air
    status = (
        when(~bool_or(in_air), "no_air")
        .when(~bool_or(in_weather), "no_weather")
        .when(bool_and(is_shared), "complete")
        .otherwise("partial")
    )
    return (
        count_feed_rows(*read_archived_feeds(spark, data_dir), RUN_LOCAL_HOUR_KEYS)
        .groupBy(*RUN_KEYS)
        .agg(
            count_if(is_shared).alias("shared_hours"),
            count_if(~in_air).alias("weather_only_hours"),
            count_if(~in_weather).alias("air_only_hours"),
            F.max(when(is_shared, col("date"))).alias("last_shared"),
            status.alias("status"),
        )
    )


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UTC offset changes (e.g. DST) within runs and the fan-out they cause in a local-time join."""
    in_weather = col("weather_rows") > 0
    in_air = col("air_rows") > 0
    utc_offset = when(in_weather, to_whole_units(SECOND, col("date") - col("valid_at")))
    run_window = Window.partitionBy(*RUN_KEYS)
    preceding_window = run_window.orderBy("valid_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_time_window = run_window.orderBy("date").rangeBetween(
        Window.currentRow, Window.currentRow
    )

    def count_at_local_time(condition: Column) -> Column:
        return count_if(condition).over(local_time_window)

    offset_before = col("offset_before")
    offset_after = col("offset_after")
    direction = (
        when(offset_after < offset_before, "back").otherwise("forward").alias("kind")
    )
    return (
        count_feed_rows(*read_archived_feeds(spark, data_dir), [*RUN_HOUR_KEYS, "date"])
        .withColumns(
            {
                "offset_before": last(utc_offset, ignorenulls=True).over(
                    preceding_window
                ),
                "offset_after": utc_offset,
                "local_pairs": count_at_local_time(in_weather)
                * count_at_local_time(in_air),
                "instant_pairs": count_at_local_time(in_weather & in_air),
            }
        )
        .filter(offset_before != offset_after)
        .select(
            *RUN_HOUR_KEYS,
            "date",
            offset_before,
            offset_after,
            direction,
            "local_pairs",
            "instant_pairs",
        )
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last successful run per registered site and feed, and whether its forecast expired.

    Age is measured relative to the latest ``landed_at`` across all responses.
    """
    site_feed_keys = ["location_id", "feed"]
    responses = union_all(
        read_responses(spark, data_dir, feed).select(
            *RUN_KEYS,
            lit(feed.name).alias("feed"),
            "landed_at",
            has_succeeded().alias("succeeded"),
        )
        for feed in FEEDS
    )
    last_successes = (
        responses.filter("succeeded")
        .groupBy(*site_feed_keys)
        .agg(F.max("run_at").alias("last_success_at"))
    )
    failure_counts = (
        responses.filter(~col("succeeded"))
        .dropDuplicates([*site_feed_keys, "run_at"])
        .join(last_successes, site_feed_keys, "left")
        .filter(~null_as_false(col("run_at") <= col("last_success_at")))
        .groupBy(*site_feed_keys)
        .agg(count("*").alias("failures"))
    )
    latest_landed_at = responses.agg(F.max("landed_at")).scalar()
    is_fresh = col("age_seconds") <= FORECAST_DAYS * DAY // SECOND
    return (
        read_locations(spark, data_dir)
        .select(
            "location_id", explode(lit([feed.name for feed in FEEDS])).alias("feed")
        )
        .join(last_successes, site_feed_keys, "left")
        .join(failure_counts, site_feed_keys, "left")
        .withColumn(
            "age_seconds",
            to_whole_units(SECOND, latest_landed_at - col("last_success_at")),
        )
        .select(
            *site_feed_keys,
            "last_success_at",
            "age_seconds",
            coalesce("failures", lit(0)).alias("failures_since"),
            (~null_as_false(is_fresh)).alias("is_expired"),
        )
    )


def flags_after_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between published flags, set before gap filling, and flags recomputed after it."""

    def count_mismatches(flag: str) -> list[Column]:
        published = col(f"published_{flag}")
        recomputed = col(flag)
        return [
            count("*").alias("row_count"),
            count_if(published == 1).alias("published_rows"),
            count_if(published < recomputed).alias("missed_rows"),
            count_if(published > recomputed).alias("withdrawn_rows"),
        ]

    cleaned_df = clean_hours(*read_archived_feeds(spark, data_dir))
    comparison_df = add_flags(
        cleaned_df.withColumns({f"published_{f}": col(f) for f in FLAGS}), FLAGS
    )
    return aggregate_columns(comparison_df, FLAGS, count_mismatches, label="flag_name")


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values outside the plausible range given in the variable catalog."""
    # Safe to collect: at most one row per measure.
    catalog = read_measure_catalog(spark, data_dir)
    ranges = {row.variable: (row.min_value, row.max_value) for row in catalog.collect()}

    def unpivot_suspect_rows(feed: Feed) -> DataFrame:
        """Filter in wide format so only the few rows with an out-of-range value are unpivoted."""
        out_of_range = (
            ~col(m).between(*ranges.get(m, (None, None))) for m in feed.measures
        )
        return (
            read_hours(spark, data_dir, feed)
            .select("*", with_optimizer_barrier(is_suspect=any_of(out_of_range)))
            .filter("is_suspect")
            .unpivot(RUN_HOUR_KEYS, feed.measures, "variable", "measure_value")
        )

    value = col("measure_value")
    min_value = col("min_value")
    max_value = col("max_value")
    return (
        union_all(map(unpivot_suspect_rows, FEEDS))
        .join(broadcast(catalog), "variable")
        .filter((value < min_value) | (value > max_value))
        .select(
            *RUN_HOUR_KEYS,
            "variable",
            value,
            when(value < min_value, "low").otherwise("high").alias("side"),
            when(value < min_value, min_value)
            .otherwise(max_value)
            .alias("limit_value"),
        )
        .distinct()
    )


def weather_outliers(
    spark: SparkSession, data_dir: str, max_mads: float = 6, min_values: int = 20
) -> DataFrame:
    """Detect weather outliers per site and hour of day using the median absolute deviation (MAD).

    An outlier is more than ``max_mads`` MADs from its group's median. Groups with fewer than
    ``min_values`` values, or with a MAD of zero, are skipped.
    """
    group_keys = ["location_id", "hour", "place"]
    weather = read_split_hours(spark, data_dir, WEATHER)
    hourly_df = distinct_hours(weather).withColumn("hour", hour("date"))
    long_df = unpivot_by_index(hourly_df, [*RUN_HOUR_KEYS, "hour"], OUTLIER_MEASURES)
    # Values within a group are mostly distinct, so map-side aggregation would only waste memory.
    num_partitions = estimate_partition_count(
        spark, weather.count() * len(OUTLIER_MEASURES)
    )
    group_stats = median_and_mad(
        count_values(
            long_df.repartition(num_partitions, *group_keys, "value"), group_keys
        ),
        group_keys,
    )
    group_stats = write_scratch_table(
        group_stats.filter((col("value_count") >= min_values) & (col("mad") > 0))
    )
    deviation = F.abs(col("value") - col("median_value"))
    threshold = col("mad") * max_mads
    # Rounding is slow, so apply it only to rows that pass the unrounded comparison.
    is_outlier = when(
        deviation > threshold,
        round_for_comparison(deviation) > round_for_comparison(threshold),
    )
    salt_key = struct("run_at", "valid_at")
    return (
        salted_join(
            long_df,
            group_stats,
            group_keys,
            salt_key,
            counted_in="value_count",
            tasks=num_partitions,
        )
        .filter(is_outlier)
        .withColumn("variable", name_at_index(OUTLIER_MEASURES, "place"))
        .select(
            *RUN_HOUR_KEYS,
            "variable",
            col("value").alias("measure_value"),
            "median_value",
            "mad",
        )
    )
