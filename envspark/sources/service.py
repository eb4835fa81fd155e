"""Build forecast API requests per location, send them from executors and parse the responses."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    element_at,
    format_string,
    get,
    isnull,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from envspark.errors import ConfigurationError
from envspark.functions.clock import DAY, HOUR, SECOND
from envspark.functions.expressions import null_as_false
from envspark.functions.geo import has_valid_coordinates
from envspark.functions.variant import get_variant_field
from envspark.schemas import FEEDS, FORECAST_DAYS, RUN_KEYS, STRING, Feed, build_schema
from envspark.sources import http
from envspark.sources.payloads import with_document

# Pickle by value so that executors can send requests without having this package installed.
cloudpickle.register_pickle_by_value(http)

# Query parameters shared by all requests, and those specific to each feed.
COMMON_PARAMETERS = {"timezone": "auto", "timeformat": "unixtime"}
FEED_PARAMETERS = {
    "weather": {
        "temperature_unit": "fahrenheit",
        "wind_speed_unit": "mph",
        "precipitation_unit": "inch",
    },
    "air": {"domains": "cams_global"},
}

FETCH_RESULT_SCHEMA = build_schema(url=STRING, body=STRING, error=STRING)


@dataclass(frozen=True)
class Service:
    """Forecast API client with per-feed endpoints and a limit on concurrent requests."""

    endpoints: Mapping[str, str]
    client: http.HttpClient = field(default_factory=http.HttpClient)
    connections: int = 8

    @classmethod
    def from_environment(cls) -> Service:
        """Load settings from ``WEATHER_FEED_URL``, ``AIR_FEED_URL`` and ``FEED_CONNECTIONS``."""
        env_vars = {feed.name: f"{feed.name.upper()}_FEED_URL" for feed in FEEDS}
        missing_vars = [
            env_var for env_var in env_vars.values() if not os.environ.get(env_var)
        ]
        if missing_vars:
            raise ConfigurationError(
                f"set {' and '.join(missing_vars)} to the service's endpoints"
            )
        return cls(
            endpoints={name: os.environ[env_var] for name, env_var in env_vars.items()},
            connections=int(os.environ.get("FEED_CONNECTIONS", cls.connections)),
        )

    def requests(
        self,
        locations_df: DataFrame,
        feed: Feed,
        variables: Sequence[str],
        start: date,
        cap: date | None,
    ) -> DataFrame:
        """Build each location's request ``url``, or set ``obstacle`` to the reason it is skipped."""
        end = min(start + FORECAST_DAYS * DAY, cap or date.max)
        request_params = {
            "hourly": ",".join(variables),
            "start_date": start,
            "end_date": end,
        }
        query = urlencode(
            request_params | COMMON_PARAMETERS | FEED_PARAMETERS[feed.name], safe=","
        )
        url = format_string(
            "%s?%s&latitude=%.4f&longitude=%.4f",
            lit(self.endpoints[feed.name]),
            lit(query),
            "latitude",
            "longitude",
        )
        date_range_error = when(lit(end < start), "the feed ends before the run date")
        skip_reason = date_range_error.when(
            ~null_as_false(has_valid_coordinates()), "the site has no valid coordinates"
        )
        return locations_df.select(
            "location_id",
            skip_reason.alias("obstacle"),
            when(skip_reason.isNull(), url).alias("url"),
        )

    def call(self, urls_df: DataFrame) -> DataFrame:
        """Fetch the ``body`` or ``error`` of each ``url``. Store the result: every action refetches."""
        client = self.client
        arrow_schema = to_arrow_schema(FETCH_RESULT_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    yield pa.RecordBatch.from_pylist([client.fetch(url)], arrow_schema)

        repartitioned_df = urls_df.select("url").repartition(self.connections, "url")
        return repartitioned_df.mapInArrow(fetch_partition, FETCH_RESULT_SCHEMA)


def to_responses(fetched_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert rows of run keys, ``landed_at``, ``body`` and ``error`` to a feed's landed responses."""
    first_interval = try_subtract(get("times", 1), get("times", 0))
    interval_seconds = coalesce(first_interval.try_cast("int"), lit(HOUR // SECOND))
    hourly = struct(
        get("times", 0).alias("time_start"),
        try_add(element_at("times", -1), interval_seconds).alias("time_end"),
        interval_seconds.alias("interval_seconds"),
        *(
            get_variant_field("document", f"hourly.{m}", "array<double>").alias(m)
            for m in feed.measures
        ),
    )
    parse_error = when(isnull("document"), "the answer is not JSON")
    return (
        with_document(fetched_df)
        .withColumn(
            "times", get_variant_field("document", "hourly.time", "array<bigint>")
        )
        .select(
            *RUN_KEYS,
            "landed_at",
            get_variant_field("document", "timezone", "string").alias("timezone"),
            coalesce("error", parse_error).alias("error"),
            when(array_size("times") > 0, hourly).alias("hourly"),
        )
    )
