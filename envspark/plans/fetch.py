"""Jobs that fetch both feeds from the forecast service."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from envspark import filesystem
from envspark.errors import LoadCheckError
from envspark.functions.clock import HOUR, day_of, timestamp
from envspark.operators.reshape import union_all
from envspark.plans.etl import run_etl
from envspark.schemas import AIR, FEEDS, RUN_KEYS, TIMESTAMP, Feed, extend_schema
from envspark.sinks.committed import CommittedTable, Partitioning
from envspark.sources.responses import (
    STATUS_OK,
    find_mergeable_runs,
    step_count,
    with_status,
)
from envspark.sources.service import FETCH_RESULT_SCHEMA, Service, to_responses
from envspark.sources.tables import read_locations, read_measure_catalog, read_responses
from envspark.workspace import run_concurrently, resolve_output_folder

CACHE_TTL = HOUR

_CACHE_SCHEMA = extend_schema(FETCH_RESULT_SCHEMA, fetched_at=TIMESTAMP)
_BY_FETCH_DAY = Partitioning("day", "fetched_at", day_of)


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime | None = None,
    air_last_day: date | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch a week of both feeds for every registered site, land the responses and report their status.

    The output folder can serve as ``data_dir`` for jobs that read responses. ``run_at`` is in
    UTC and defaults to now. Successful responses are cached for an hour, co-located sites share a
    request, and failures are landed as responses with an error. Landing is idempotent per run.
    """
    service = service or Service.from_environment()
    folder = resolve_output_folder(spark, output_dir)
    started_at = _utc_now()
    run_at = run_at or started_at

    sites = read_locations(spark, data_dir)
    catalog_variables = {
        row.variable for row in read_measure_catalog(spark, data_dir).collect()
    }
    requests = {
        feed: service.requests(
            _find_pending_sites(sites, feed, run_at, folder),
            feed,
            variables=[
                measure for measure in feed.measures if measure in catalog_variables
            ],
            start=run_at.date(),
            cap=air_last_day if feed is AIR else None,
        )
        for feed in FEEDS
    }
    cache = CommittedTable(
        spark, f"{folder}/service_answers", _CACHE_SCHEMA, _BY_FETCH_DAY
    )
    results = _fetch_with_cache(
        service, union_all(requests.values()), cache, now=run_at
    )
    landed_at = run_at + (_utc_now() - started_at)

    landing_tasks = [
        partial(
            _land_responses,
            requests[feed].join(results, "url", "left"),
            feed,
            run_at,
            landed_at,
            folder,
        )
        for feed in FEEDS
    ]
    return union_all(run_concurrently(spark, *landing_tasks))


def live_forecast_run(
    spark: SparkSession,
    data_dir: str,
    destination: str = "skip",
    table: str | None = None,
    output_dir: str | None = None,
    air_last_day: date | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fetch the coming week's forecast for every registered site, then clean and load only that run.

    ``destination`` is 'catalog' or 'database'; anything else skips the load. If no site's run
    is usable, ``LoadCheckError`` is raised and the destination is left unchanged.
    """
    folder = resolve_output_folder(spark, output_dir)
    run_at = _utc_now()
    live_feed_fetch(spark, data_dir, folder, run_at, air_last_day, service)
    weather, air = (
        _read_landed_responses(spark, feed, run_at, folder) for feed in FEEDS
    )
    if find_mergeable_runs(weather, air).isEmpty():
        raise LoadCheckError(f"no site has usable answers in both feeds; see {folder}")
    return run_etl(weather, air, destination, table, folder)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _read_landed_responses(
    spark: SparkSession, feed: Feed, run_at: datetime, folder: str
) -> DataFrame:
    return read_responses(spark, folder, feed).filter(
        col("run_at") == timestamp(run_at)
    )


def _find_pending_sites(
    sites: DataFrame, feed: Feed, run_at: datetime, folder: str
) -> DataFrame:
    spark = sites.sparkSession
    if not filesystem.find(spark, folder, f"{feed.responses_table}.parquet"):
        return sites
    return sites.join(
        _read_landed_responses(spark, feed, run_at, folder), "location_id", "left_anti"
    )


def _fetch_with_cache(
    service: Service, requests: DataFrame, cache: CommittedTable, now: datetime
) -> DataFrame:
    """Fetch URLs with no fresh cached success, then return one ``body`` or ``error`` per ``url``."""
    ttl_cutoff = now - CACHE_TTL
    is_fresh = (col("fetched_at") > timestamp(ttl_cutoff)) & (
        col("fetched_at") <= timestamp(now)
    )

    def read_fresh_entries() -> DataFrame:
        # Request URLs include the run date, so entries in other days' partitions can't match.
        return cache.read([str(now.date())]).filter(is_fresh)

    cached_urls = read_fresh_entries().filter(isnull("error")).select("url")
    urls_to_fetch = requests.select("url").dropna().distinct().subtract(cached_urls)
    cache.append(service.call(urls_to_fetch).withColumn("fetched_at", timestamp(now)))

    success_then_recency = struct(isnull("error"), "fetched_at")
    preferred_result = max_by(struct("body", "error"), success_then_recency)
    results = (
        read_fresh_entries()
        .groupBy("url")
        .agg(preferred_result.alias("answer"))
        .select("url", "answer.*")
    )
    # Use a sort-merge join: bodies compress so well that Spark would underestimate and broadcast them.
    return results.hint("merge")


def _land_responses(
    answered: DataFrame, feed: Feed, run_at: datetime, landed_at: datetime, folder: str
) -> DataFrame:
    """Append fetch results to the feed's responses table and return statuses for the whole run."""
    timestamped_df = answered.withColumns(
        {
            "run_at": timestamp(run_at),
            "landed_at": timestamp(landed_at),
            "error": coalesce("obstacle", "error"),
        }
    )
    to_responses(timestamped_df, feed).write.parquet(
        f"{folder}/{feed.responses_table}.parquet", "append"
    )
    return with_status(
        _read_landed_responses(answered.sparkSession, feed, run_at, folder), feed
    ).select(
        lit(feed.name).alias("feed"),
        *RUN_KEYS,
        "status",
        when(col("status") == STATUS_OK, step_count().cast("int")).alias("step_count"),
        "error",
    )
