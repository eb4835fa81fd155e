"""Incremental loading of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from envspark.operators import star
from envspark.operators.keys import get_max_key, with_dense_key
from envspark.operators.merge import score_distinct_hours, count_join_pairs
from envspark.operators.skew import find_hot_keys, expand_copies, get_shuffle_partitions
from envspark.schemas import (
    DIM_DATETIME,
    DIM_LOCATION,
    FACT,
    RUN_KEYS,
    RUN_LOCAL_HOUR_KEYS,
    STAR_TABLES,
)
from envspark.sinks import catalog
from envspark.sinks.committed import CommittedTable
from envspark.sinks.files import quarantine
from envspark.sinks.warehouse import check_foreign_keys
from envspark.workspace import run_concurrently, temporary_table

_FACT_HOUR_KEYS = ["env_id", "run_at", "datetime_id"]


class IncrementalWarehouse:
    """A star schema built from numbered incremental loads, with stable surrogate keys.

    Dimensions receive only missing rows, and a load's facts are written last, in one commit. An
    interrupted load can therefore be retried safely, even if its input has grown since.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._tables = {
            name: CommittedTable(spark, f"{folder}/{name}", STAR_TABLES[name])
            for name in (DIM_DATETIME, DIM_LOCATION, FACT)
        }
        self.times, self.sites, self.facts = self._tables.values()

    def add(self, load_id: int, staging_df: DataFrame, locations_df: DataFrame) -> None:
        """Append a load's new hours, newly registered sites and facts, continuing each key sequence."""
        if not self.facts.has_batch(load_id):
            self._extend_dimensions(load_id, staging_df, locations_df)
            self._append(
                load_id, star.facts(staging_df, self.times.read(), self.sites.read())
            )

    def catch_up(
        self, weather_df: DataFrame, air_df: DataFrame, locations_df: DataFrame
    ) -> None:
        """Backfill missing facts from the two feeds as the next load.

        Row counts per run and hour identify missing facts, and only those hours are scored.
        Partially loaded hours are compared value by value. Rows from unregistered sites are
        quarantined and retried on later loads.
        """
        load_id = self.facts.next_batch()
        with (
            temporary_table(self._short_stretches(weather_df, air_df)) as ranges_df,
            temporary_table(
                ranges_df.filter(isnotnull("datetime_id")).select(*_FACT_HOUR_KEYS)
            ) as partial_hours_df,
            temporary_table(
                _build_staging_rows(weather_df, air_df, ranges_df)
            ) as staging_df,
        ):
            unregistered_df = staging_df.join(locations_df, "location_id", "left_anti")
            run_concurrently(
                self.spark,
                lambda: self._extend_dimensions(load_id, staging_df, locations_df),
                lambda: quarantine(unregistered_df, self.folder, "unregistered_sites"),
            )
            expected_df = star.facts(
                staging_df, self.times.read(), self.sites.read(), "copies"
            )
            self._append(load_id, self._lacking(expected_df, partial_hours_df))

    def by_hour(self, facts_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate facts per run and local hour, returning both natural and surrogate keys."""
        dim_datetime_df = self.times.read().select(
            "datetime_id", col("timestamp_local").alias("date")
        )
        dim_location_df = self.sites.read().select("env_id", "location_id")
        totals_df = facts_df.groupBy(*_FACT_HOUR_KEYS).agg(*aggregates)
        joined_df = totals_df.join(dim_datetime_df, "datetime_id").join(
            dim_location_df, "env_id"
        )
        return joined_df.select(*RUN_LOCAL_HOUR_KEYS, *totals_df.drop("run_at").columns)

    def publish(self, schema: str) -> None:
        """Validate the foreign keys, then publish the three tables as catalog views, facts last."""
        check_foreign_keys(lambda name: self._tables[name].read())
        for name, table in self._tables.items():
            catalog.publish_view(table, f"{schema}.{name}", self.folder)

    def _short_stretches(self, weather_df: DataFrame, air_df: DataFrame) -> DataFrame:
        """Return each run's hour ranges with missing facts, from ``first_date`` to ``last_date``.

        A new run is one range. A partially loaded hour is its own range, with its surrogate keys.
        """
        stored_counts_df = self.by_hour(self.facts.read(), count("*").alias("stored"))
        running_stored_hours = count("stored").over(
            Window.partitionBy(*RUN_KEYS).orderBy("date")
        )
        return (
            count_join_pairs(weather_df, air_df)
            .join(stored_counts_df, RUN_LOCAL_HOUR_KEYS, "left")
            .withColumn("stretch", running_stored_hours)
            .filter(col("pairs") > coalesce("stored", lit(0)))
            .groupBy(*RUN_KEYS, "stretch", "env_id", "datetime_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        )

    def _lacking(
        self, expected_df: DataFrame, partial_hours_df: DataFrame
    ) -> DataFrame:
        """Return each expected fact ``copies`` times, minus the copies in partially loaded hours.

        Most facts occur once, in an hour with no stored facts, and these skip the shuffle.
        """
        existing_df = (
            self.facts.read()
            .drop("fact_id")
            .join(partial_hours_df, _FACT_HOUR_KEYS, "left_semi")
        )
        flagged_df = expected_df.join(
            partial_hours_df.withColumn("is_begun", lit(True)), _FACT_HOUR_KEYS, "left"
        )
        is_new_and_unique = isnull("is_begun") & (col("copies") == 1)
        to_reconcile_df = flagged_df.filter(~is_new_and_unique).drop("is_begun")
        signed_counts_df = to_reconcile_df.unionByName(
            existing_df.withColumn("copies", lit(-1))
        )
        net_counts_df = signed_counts_df.groupBy(*existing_df.columns).agg(
            F.sum("copies").alias("copies")
        )
        missing_df = expand_copies(net_counts_df.filter(col("copies") > 0))
        return (
            flagged_df.filter(is_new_and_unique)
            .select(*existing_df.columns)
            .unionByName(missing_df)
        )

    def _extend_dimensions(
        self, load_id: int, staging_df: DataFrame, locations_df: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._add_times(load_id, staging_df),
            lambda: self._add_sites(load_id, locations_df),
        )

    def _append(self, load_id: int, facts_df: DataFrame) -> None:
        max_fact_id = get_max_key(self.facts.read(), "fact_id")
        self.facts.append(
            with_dense_key(facts_df, "fact_id", after=max_fact_id), load_id
        )

    def _add_times(self, load_id: int, staging_df: DataFrame) -> None:
        existing_df = self.times.read()
        new_df = (
            staging_df.select("date")
            .distinct()
            .subtract(existing_df.select("timestamp_local"))
        )
        self.times.append(
            star.build_datetime_dimension(
                new_df, get_max_key(existing_df, "datetime_id")
            ),
            load_id,
        )

    def _add_sites(self, load_id: int, locations_df: DataFrame) -> None:
        existing_df = self.sites.read()
        new_df = locations_df.join(existing_df, "location_id", "left_anti")
        self.sites.append(
            star.build_location_dimension(new_df, get_max_key(existing_df, "env_id")),
            load_id,
        )


def _build_staging_rows(
    weather_df: DataFrame, air_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Return the distinct scored hours within the given ranges.

    Repartitioning by run lets a feed be filtered, deduplicated and joined in a single shuffle. Runs
    skewed by duplicates skip it, so they are deduplicated before being shuffled to a single task.
    """
    hot_keys_df = find_hot_keys(
        weather_df.select(*RUN_KEYS).union(air_df.select(*RUN_KEYS)), RUN_KEYS
    )
    is_in_range = col("date").between(col("first_date"), col("last_date"))

    def filter_feed(feed_df: DataFrame, join_type: str) -> DataFrame:
        hours_df = feed_df.join(hot_keys_df, RUN_KEYS, join_type)
        run_conditions = (hours_df[key] == ranges_df[key] for key in RUN_KEYS)
        return hours_df.join(ranges_df, [*run_conditions, is_in_range], "left_semi")

    num_partitions = get_shuffle_partitions(weather_df.sparkSession)
    regular_dfs = (
        filter_feed(df, "left_anti").repartition(num_partitions, *RUN_KEYS)
        for df in (weather_df, air_df)
    )
    skewed_dfs = (filter_feed(df, "left_semi") for df in (weather_df, air_df))
    return score_distinct_hours(*regular_dfs).unionByName(
        score_distinct_hours(*skewed_dfs)
    )
