"""Streaming jobs that process landed API responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from envspark.functions.clock import HOUR, SECOND, interval, to_whole_units
from envspark.functions.expressions import any_of, sum_or_zero
from envspark.operators.latest import get_latest_runs
from envspark.operators.reshape import union_all
from envspark.operators.upsert import newest_per_site
from envspark.plans.etl import clean_runs
from envspark.schemas import (
    AIR,
    BIGINT,
    FEEDS,
    INPUT_TABLES,
    RUN_KEYS,
    SCORED_HOURS_SCHEMA,
    STRING,
    WEATHER,
    Feed,
    extend_schema,
)
from envspark.sinks.committed import BY_RUN_WEEK, CommittedTable
from envspark.sources.responses import (
    STATUS_ABSENT,
    STATUS_OK,
    extract_hours,
    has_succeeded,
    find_mergeable_runs,
    find_invalid_responses,
    usable,
)
from envspark.streaming.ledger import read_run_rows, open_run_ledger
from envspark.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    with_cached_batch,
    make_changelog_handler,
)
from envspark.workspace import run_concurrently, resolve_output_folder, temporary_table

MAX_ON_TIME_DELAY = HOUR


class ResponseStore:
    """Stores one feed's responses, deduplicated by run.

    Valid responses go to ``accepted``, either unchanged or, if ``unpacked``, as hourly rows.
    Invalid responses go to ``quarantine`` with a rejection reason.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feed: Feed, unpacked: bool
    ) -> None:
        self.spark = spark
        self.feed = feed
        self._accept = extract_hours if unpacked else usable
        table_name = feed.hours_table if unpacked else feed.responses_table
        self.accepted = CommittedTable(
            spark, f"{folder}/{table_name}", INPUT_TABLES[table_name], BY_RUN_WEEK
        )
        self.quarantine = CommittedTable(
            spark,
            f"{folder}/quarantine/{feed.responses_table}",
            extend_schema(feed.responses_schema, status=STRING),
            BY_RUN_WEEK,
        )
        self.ledger = open_run_ledger(spark, f"{folder}/{feed.name}_runs")

    def receive(self, responses: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of responses, skipping runs that were already ingested."""
        seen_runs = read_run_rows(self.ledger, responses.select(*RUN_KEYS).distinct())
        new_responses = responses.dropDuplicates(RUN_KEYS).join(
            seen_runs, RUN_KEYS, "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.append_once(
                self._accept(new_responses, self.feed), batch_id
            ),
            lambda: self.quarantine.append_once(
                find_invalid_responses(new_responses, self.feed), batch_id
            ),
        )
        # Write the ledger last, so an interrupted batch never marks an unwritten run as ingested.
        self.ledger.append_once(new_responses, batch_id)
        tables = (self.accepted, self.quarantine, self.ledger)
        run_concurrently(self.spark, *(table.compact for table in tables))


class ForecastPublisher:
    """Publishes a site's cleaned forecast once both feeds of a newer run have been received.

    Every step is idempotent, so an interrupted micro-batch can safely be replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.inboxes = [
            ResponseStore(spark, f"{folder}/received", feed, unpacked=False)
            for feed in FEEDS
        ]
        self.published = CommittedTable(
            spark,
            f"{folder}/published_forecast",
            extend_schema(SCORED_HOURS_SCHEMA, batch=BIGINT),
            resolve=partial(newest_per_site, version=("run_at", "batch")),
        )

    def handle(self, responses: DataFrame, batch_id: int) -> None:
        """Process a micro-batch whose rows hold a response in the ``weather`` or ``air`` struct."""
        steps = [
            partial(store.receive, _select_feed(responses, store.feed), batch_id)
            for store in self.inboxes
        ]
        run_concurrently(self.spark, *steps)

        batch_runs = union_all(
            _select_feed(responses, feed).select(*RUN_KEYS) for feed in FEEDS
        ).distinct()
        weather, air = (
            read_run_rows(store.accepted, batch_runs) for store in self.inboxes
        )
        with temporary_table(
            get_latest_runs(find_mergeable_runs(weather, air))
        ) as latest_runs:
            forecasts = clean_runs(weather, air, latest_runs)
            versioned_forecasts = forecasts.withColumn(
                "batch", lit(batch_id).cast(BIGINT)
            )
            self.published.append_once(versioned_forecasts, batch_id)
        self.published.compact()


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest air responses as hourly rows, deduplicated by run, and return per-site statistics."""
    folder = resolve_output_folder(spark, output_dir)
    store = ResponseStore(spark, f"{folder}/ingested", AIR, unpacked=True)
    responses = pace.read(spark, data_dir, AIR.responses_table)
    pace.run(
        responses, with_cached_batch(store.receive), f"{folder}/checkpoints/ingested"
    )

    stored_runs = (
        store.accepted.read()
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("hours"),
            F.min("valid_at").alias("since"),
            F.max("valid_at").alias("until"),
        )
    )
    return (
        stored_runs.unionByName(
            store.quarantine.read().select(*RUN_KEYS), allowMissingColumns=True
        )
        .groupBy("location_id")
        .agg(
            count("hours").alias("usable_runs"),
            count_if(isnull("hours")).alias("quarantined_runs"),
            sum_or_zero("hours").alias("hour_rows"),
            F.min("since").alias("first_valid_at"),
            F.max("until").alias("last_valid_at"),
        )
    )


def stream_forecast_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the full ETL as a stream, replacing a site's forecast when a newer run is complete."""
    folder = resolve_output_folder(spark, output_dir)
    publisher = ForecastPublisher(spark, folder)

    def read_as_struct(feed: Feed) -> DataFrame:
        responses = pace.read(spark, data_dir, feed.responses_table)
        return responses.select(struct("*").alias(feed.name))

    all_responses = read_as_struct(WEATHER).unionByName(
        read_as_struct(AIR), allowMissingColumns=True
    )
    pace.run(
        all_responses,
        with_cached_batch(publisher.handle),
        f"{folder}/checkpoints/published_forecast",
    )
    return publisher.published.read().drop("batch")


def stream_incomplete_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track runs with a failed, late or missing feed."""
    folder = resolve_output_folder(spark, output_dir)
    weather = _select_arrival_status(
        pace.read(spark, data_dir, WEATHER.responses_table), WEATHER
    )
    air = _select_arrival_status(pace.read(spark, data_dir, AIR.responses_table), AIR)
    arrivals = weather.unionByName(air, allowMissingColumns=True)
    state_columns = [f"{feed.name}_state" for feed in FEEDS]
    delay_columns = [f"{feed.name}_delay_seconds" for feed in FEEDS]

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        return df.groupBy(*RUN_KEYS).agg(
            *(F.max(name).alias(name) for name in state_columns + delay_columns)
        )

    table = CommittedTable(
        spark, f"{folder}/run_arrivals", arrivals.schema, BY_RUN_WEEK, aggregate_by_run
    )
    pace.run(
        arrivals, make_changelog_handler(table), f"{folder}/checkpoints/run_arrivals"
    )
    is_aborted = any_of(
        col(name).isin(STATUS_ABSENT, "failed") for name in state_columns
    )
    return (
        table.read()
        .fillna(STATUS_ABSENT, state_columns)
        .filter(any_of(col(name) != STATUS_OK for name in state_columns))
        .select(
            *RUN_KEYS, *state_columns, *delay_columns, is_aborted.alias("is_aborted")
        )
    )


def _select_arrival_status(responses: DataFrame, feed: Feed) -> DataFrame:
    delay = col("landed_at") - col("run_at")
    state = (
        when(~has_succeeded(), "failed")
        .when(delay > interval(MAX_ON_TIME_DELAY), "late")
        .otherwise(STATUS_OK)
    )
    return responses.select(
        *RUN_KEYS,
        state.alias(f"{feed.name}_state"),
        to_whole_units(SECOND, delay).alias(f"{feed.name}_delay_seconds"),
    )


def _select_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    return responses.filter(isnotnull(feed.name)).select(f"{feed.name}.*")
