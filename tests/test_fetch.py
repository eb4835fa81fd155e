"""Tests for fetching from the forecast API, using fake endpoints and responses."""

import json
import sys
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pytest
from pyspark import cloudpickle

from envspark.errors import ConfigurationError, LoadCheckError
from envspark.plans.fetch import live_feed_fetch, live_forecast_run
from envspark.schemas import MEASURES, WEATHER
from envspark.sources import http
from envspark.sources.service import Service
from tests.builders import to_datetime, site_row
from tests.compare import collect_sorted

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENDPOINTS = {
    "weather": "https://feeds.invalid/weather",
    "air": "https://feeds.invalid/air",
}


@dataclass
class FakeService:
    """Log each request to disk and return two hours of data, or HTTP 400 if latitude < 0."""

    calls: Path

    def __call__(self, url: str) -> tuple[int, str]:
        (self.calls / uuid4().hex).write_text(url)
        params = dict(parse_qsl(urlsplit(url).query))
        if float(params["latitude"]) < 0:
            return 400, "out of range"
        hourly = {
            "time": [0, 3600],
            **dict.fromkeys(params["hourly"].split(","), [1.5, None]),
        }
        return 200, json.dumps({"timezone": "Asia/Tokyo", "hourly": hourly})

    def queries(self, feed: str) -> list[dict[str, str]]:
        urls = sorted(urlsplit(file.read_text()) for file in self.calls.iterdir())
        return [dict(parse_qsl(url.query)) for url in urls if url.path == f"/{feed}"]


@pytest.fixture
def fake(tmp_path_factory) -> FakeService:
    return FakeService(tmp_path_factory.mktemp("calls"))


@pytest.fixture
def service(fake) -> Service:
    return Service(ENDPOINTS, http.HttpClient(get=fake), connections=2)


@pytest.fixture
def register(data) -> str:
    sites = [
        site_row(1),
        site_row(2),
        site_row(3, latitude=None),
        site_row(4, latitude=-30),
    ]
    return data(
        locations=sites, variable_catalog=[{"variable": name} for name in MEASURES]
    )


@pytest.fixture
def fetch(spark, register, out, service):
    return lambda hour, **options: live_feed_fetch(
        spark, register, out, run_at=to_datetime(hour), service=service, **options
    )


def test_fetch_reports_every_site_and_deduplicates_requests_by_coordinates(fetch, fake):
    report_df = fetch(0, air_last_day=date(2026, 5, 3))
    assert collect_sorted(
        report_df.filter("feed = 'air'"), "location_id", "status", "step_count", "error"
    ) == [
        (1, "ok", 2, None),
        (2, "ok", 2, None),
        (3, "request_failed", None, "the site has no valid coordinates"),
        (4, "request_failed", None, "status 400: out of range"),
    ]
    _, shared_query = fake.queries("weather")
    assert shared_query["hourly"] == ",".join(WEATHER.measures)
    assert (shared_query["start_date"], shared_query["end_date"]) == (
        "2026-05-01",
        "2026-05-08",
    )
    assert (shared_query["latitude"], shared_query["temperature_unit"]) == (
        "40.0000",
        "fahrenheit",
    )
    assert {query["end_date"] for query in fake.queries("air")} == {"2026-05-03"}


def test_live_run_loads_unless_no_site_has_usable_data(spark, register, out, service):
    live_forecast_run(spark, register, "catalog", "live", out, service=service)
    with pytest.raises(LoadCheckError, match="no site"):
        live_forecast_run(
            spark, register, "catalog", "live", out, date(2000, 1, 1), service
        )
    loaded_rows = collect_sorted(
        spark.table("live"), "location_id", "hour(date)", "ozone"
    )
    assert loaded_rows == [(1, 9, 1.5), (1, 10, 1.5), (2, 9, 1.5), (2, 10, 1.5)]


def test_caches_only_successful_responses_with_one_hour_ttl(fetch, fake):
    request_counts = []
    for hour in (6, 6, 6.9, 7):
        assert fetch(hour).count() == 8
        request_counts.append(len(fake.queries("weather")))
    assert request_counts == [2, 2, 3, 5]


def test_skips_requests_for_feed_past_its_end_date(fetch, fake):
    report_df = fetch(0, air_last_day=date(2026, 4, 30)).filter("feed = 'air'")
    assert set(collect_sorted(report_df, "error")) == {
        ("the feed ends before the run date",)
    }
    assert not fake.queries("air")


@pytest.mark.parametrize(
    ("answers", "waits", "body"),
    [
        ([200], [], "answer"),
        ([503, OSError("reset"), 429, 200], [0.2, 0.4, 0.8], "answer"),
        ([500] * 6, [0.2, 0.4, 0.8, 1.6, 3.2], None),
        ([404], [], None),
    ],
)
def test_retries_with_exponential_backoff(monkeypatch, answers, waits, body):
    actual_waits, responses = [], iter(answers)

    def fake_get(_: str) -> tuple[int, str]:
        response = next(responses)
        if isinstance(response, Exception):
            raise response
        return response, "answer"

    monkeypatch.setattr(http, "sleep", actual_waits.append)
    result = http.HttpClient(fake_get).fetch("url")
    assert (actual_waits, result["body"]) == (waits, body)
    assert (result["error"] is None) == (body is not None)


def test_default_http_client_reads_url(tmp_path):
    file = tmp_path / "answer.json"
    file.write_text('{"unit": "°F"}', encoding="utf-8")
    assert http.HttpClient().fetch(file.as_uri())["body"] == '{"unit": "°F"}'


def test_reads_endpoints_from_environment(monkeypatch):
    monkeypatch.setenv("WEATHER_FEED_URL", ENDPOINTS["weather"])
    with pytest.raises(ConfigurationError, match="AIR_FEED_URL"):
        Service.from_environment()
    monkeypatch.setenv("AIR_FEED_URL", ENDPOINTS["air"])
    assert Service.from_environment() == Service(ENDPOINTS)
