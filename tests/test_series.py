"""Test time series operators against plain Python reference results across block sizes."""

from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from envspark.functions.clock import DAY, HOUR, interval
from envspark.operators import series
from tests.builders import to_datetime, create_df
from tests.compare import collect_sorted

parametrize_block_size = pytest.mark.parametrize(
    "block", [HOUR, 7 * HOUR, 14 * DAY], ids=str
)


def _make_series_with_gaps() -> dict[int, dict[float, int | None]]:
    rng = Random(3)
    hours = sorted([*rng.sample(range(120), 80), 30.5, 61.5, 900, 901])
    return {
        1: {hour: rng.choice([None, rng.randrange(100)]) for hour in hours},
        2: {hour: 5 if hour == 50 else None for hour in range(40, 70)},
        3: {0: None},
    }


SERIES = _make_series_with_gaps()
POINTS = [(site, hour) for site in SERIES for hour in SERIES[site]]


def values(site: int, after: float = -1, until: float = 1000) -> list[int]:
    return [
        v for hour, v in SERIES[site].items() if after < hour <= until and v is not None
    ]


@pytest.fixture
def hours(spark):
    rows = [(site, to_datetime(hour), SERIES[site][hour]) for site, hour in POINTS]
    return create_df(
        spark, rows, "location_id bigint, valid_at timestamp_ntz, value double"
    )


@parametrize_block_size
def test_build_hourly_spine(hours, block):
    hour_ranges = {
        site: range(min(site_series), max(site_series) + 1)
        for site, site_series in SERIES.items()
    }
    expected = [
        (site, to_datetime(hour)) for site in hour_ranges for hour in hour_ranges[site]
    ]
    assert collect_sorted(series.build_hourly_spine(hours, block)) == expected


@parametrize_block_size
def test_fill_series(hours, block):
    expected = [
        (
            site,
            to_datetime(hour),
            [None, *values(site)[:1], *values(site, until=hour)][-1],
        )
        for site, hour in POINTS
    ]
    assert collect_sorted(series.fill_series(hours, ["value"], block)) == expected


@parametrize_block_size
def test_add_nearest_non_null(hours, block):
    value = col("value")
    result_df = series.add_nearest_non_null(
        hours, "valid_at", {"before": value}, include_own=False, block=block
    )
    result_df = series.add_nearest_non_null(
        result_df, "valid_at", {"next": value}, from_later=True, block=block
    )
    expected = [
        (
            [None, *values(site, until=hour - 0.1)][-1],
            [*values(site, after=hour - 0.1), None][0],
        )
        for site, hour in POINTS
    ]
    assert [row[-2:] for row in collect_sorted(result_df)] == expected


@parametrize_block_size
@pytest.mark.parametrize("gaps", [[1], [0.5, 1, 1.5, 2]], ids=str)
def test_sessionize(hours, block, gaps):
    expected = []
    for site, hour in POINTS:
        if expected and expected[-1][0] == site and hour - expected[-1][1][-1] in gaps:
            expected[-1][1].append(hour)
        else:
            expected.append((site, [hour]))

    sessions_df = series.sessionize(
        hours,
        continues=lambda gap: gap.isin(
            [interval(allowed_gap * HOUR) for allowed_gap in gaps]
        ),
        totals={"rows": series.PartialAggregate(F.sum, lit(1))},
        block=block,
    )
    assert collect_sorted(sessions_df) == [
        (site, to_datetime(session[0]), to_datetime(session[-1]), len(session))
        for site, session in expected
    ]


@parametrize_block_size
def test_rolling_means(hours, block):
    windows = [values(site, after=hour - 8, until=hour) for site, hour in POINTS]
    actual = collect_sorted(series.rolling_means(hours, {"value": 8}, block))
    assert [row[-1] for row in actual] == [len(window) for window in windows]
    assert [row[-2] for row in actual] == pytest.approx(
        [mean(window) if window else None for window in windows]
    )
