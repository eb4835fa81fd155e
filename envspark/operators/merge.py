"""Join the weather and air feeds on run and local hour.

When daylight saving time ends, one local hour maps to two instants and the join yields four rows.
To join on the absolute timestamp instead, pass ``on="valid_at"`` to :func:`merge_feeds`.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
)

from envspark.functions.scores import DEFAULT_RULES, ScoringRules
from envspark.operators.scoring import add_scores_and_flags
from envspark.operators.skew import COPIES_PER_BLOCK, MAX_HOT_KEYS, expand_copies
from envspark.schemas import (
    AIR,
    MEASURES,
    RUN_KEYS,
    RUN_LOCAL_HOUR_KEYS,
    SCORED_HOURS_SCHEMA,
    WEATHER,
    Feed,
)

# The absolute timestamp from each side of the join.
VALID_AT_COLUMNS = ["weather_valid_at", "air_valid_at"]


def join_feeds(weather: DataFrame, air: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join the feeds with a sort-merge join, since both grow at the same rate.

    Spark's size estimates ignore the rows added by exploding, so it would otherwise broadcast one.
    """
    return weather.hint("merge").join(air, join_keys)


def merge_feeds(
    weather: DataFrame,
    air: DataFrame,
    on: Literal["date", "valid_at"] = "date",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join weather and air rows on run and hour. Duplicate keys multiply the output rows.

    The join key distributes a high-volume site across all tasks. An extra pass finds skewed hours,
    for which only distinct rows are joined and the duplicates are then expanded in parallel.
    Pass the result of :func:`count_join_pairs` as ``counts`` to skip the extra pass.
    """
    join_keys = [*RUN_KEYS, on]
    feed_dfs = {
        "weather": weather.withColumn("weather_valid_at", col("valid_at")),
        "air": air.select(
            *join_keys, col("valid_at").alias("air_valid_at"), *AIR.measures
        ),
    }
    skewed_hours = (counts or count_join_pairs(weather, air, join_keys)).filter(
        is_skewed_hour()
    )
    hot_keys = broadcast(
        skewed_hours.orderBy(desc("pairs"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys)
    )

    def count_hot_rows(feed_name: str) -> DataFrame:
        hot_rows = feed_dfs[feed_name].join(hot_keys, join_keys, "left_semi")
        return hot_rows.groupBy(*hot_rows.columns).agg(
            count("*").alias(f"{feed_name}_rows")
        )

    columns = [*RUN_LOCAL_HOUR_KEYS, *VALID_AT_COLUMNS, *MEASURES]
    non_skewed_pairs = join_feeds(
        *(df.join(hot_keys, join_keys, "left_anti") for df in feed_dfs.values()),
        join_keys,
    )
    copies = col("weather_rows") * col("air_rows")
    skewed_pairs = join_feeds(*map(count_hot_rows, feed_dfs), join_keys).select(
        *columns, copies.alias("copies")
    )
    return non_skewed_pairs.select(*columns).union(expand_copies(skewed_pairs))


def is_skewed_hour() -> Column:
    """Return a predicate for :func:`count_join_pairs` rows with too many pairs for one task."""
    return col("pairs") > COPIES_PER_BLOCK


def merge_and_score_hours(
    weather: DataFrame, air: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Merge the feeds and add scores and flags, without any cleaning."""
    return add_scores_and_flags(
        merge_feeds(weather, air).drop(*VALID_AT_COLUMNS), rules
    )


def deduplicate_readings(hours: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a feed on run, local hour and measures.

    Adds the earliest timestamp as ``<feed>_valid_at`` and the row count as ``<feed>_copies``.
    """
    return hours.groupBy(*RUN_LOCAL_HOUR_KEYS, *feed.measures).agg(
        F.min("valid_at").alias(f"{feed.name}_valid_at"),
        count("*").alias(f"{feed.name}_copies"),
    )


def score_distinct_hours(
    weather: DataFrame, air: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct :func:`merge_and_score_hours` rows with both timestamps and ``copies``.

    Joined rows are equal only if both sides are, so each feed is deduplicated before the join.
    This keeps the output from growing quadratically with the number of duplicates.
    """
    readings = deduplicate_readings(weather, WEATHER).unionByName(
        deduplicate_readings(air, AIR).select(
            *RUN_LOCAL_HOUR_KEYS,
            struct("air_valid_at", "air_copies", *AIR.measures).alias("air"),
        ),
        allowMissingColumns=True,
    )
    # Unlike a join, a window can reuse the partitioning by run, as can the downstream fill step.
    pairs = (
        readings.repartition(*RUN_KEYS)
        .withColumn(
            "air", collect_list("air").over(Window.partitionBy(*RUN_LOCAL_HOUR_KEYS))
        )
        .filter(isnotnull("weather_copies"))
        .select("*", inline("air"))
    )
    copies = col("weather_copies") * col("air_copies")
    scored = add_scores_and_flags(pairs, rules)
    return scored.select(
        *SCORED_HOURS_SCHEMA.names, *VALID_AT_COLUMNS, copies.alias("copies")
    )


def count_feed_rows(weather: DataFrame, air: DataFrame, keys: list[str]) -> DataFrame:
    """Count ``weather_rows`` and ``air_rows`` for each key present in either feed."""
    weather_keys = weather.select(*keys, lit(True).alias("is_weather"))
    air_keys = air.select(*keys, lit(False).alias("is_weather"))
    return (
        weather_keys.union(air_keys)
        .groupBy(*keys)
        .agg(
            count_if("is_weather").alias("weather_rows"),
            count_if(~col("is_weather")).alias("air_rows"),
        )
    )


def count_join_pairs(
    weather: DataFrame, air: DataFrame, join_keys: list[str] = RUN_LOCAL_HOUR_KEYS
) -> DataFrame:
    """Return the join's output row count per key as ``pairs``, without running the join."""
    pair_count = col("weather_rows") * col("air_rows")
    return (
        count_feed_rows(weather, air, join_keys)
        .filter(pair_count > 0)
        .select(*join_keys, pair_count.alias("pairs"))
    )
