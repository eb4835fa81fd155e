"""Tests for numeric, text, time, geospatial and JSON column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, parse_json, struct

from envspark.functions import clock, variant
from envspark.functions.expressions import argmax_name, nearest_int
from envspark.functions.geo import haversine_km, to_position
from envspark.functions.text import clean_header, clean_name, parse_number, parse_time
from envspark.functions.units import CONVERSIONS
from envspark.functions.zones import is_zone, resolve_alias, utc_to_local
from tests.builders import create_df

# Falls in the session time zone's DST gap, when clocks jump from 02:00 to 03:00.
SKIPPED_HOUR = datetime(2026, 3, 8, 2, 30)


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to typed values, preserving order."""

    def evaluate(column_fn, data_type: str, values) -> list:
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_nearest_int_rounds_half_to_even(apply):
    cases = {2.5: 2, 3.5: 4, -0.5: 0, 99.51: 100, 3e9: None, None: None}
    assert apply(nearest_int, "double", cases) == list(cases.values())


def test_argmax_name(apply):
    def get_max_name(pair):
        return argmax_name({"first": pair[0], "second": pair[1]})

    pairs = [[1, 2], [2, 2], [None, -1], [None, None]]
    assert apply(get_max_name, "array<double>", pairs) == [
        "second",
        "first",
        "second",
        None,
    ]


def test_name_normalization_matches_in_python_and_spark(apply):
    cases = {" A--B c_ ": "a_b_c_", " PM2.5\t": "pm2.5", "Été _ 2m": "été_2m", "": ""}
    assert list(map(clean_name, cases)) == list(cases.values())
    assert apply(clean_header, "string", cases) == list(cases.values())


def test_parse_number_accepts_only_finite_decimals(apply):
    assert apply(parse_number, "string", ["1", "+.5", "5.", "-1E-2"]) == [
        1,
        0.5,
        5,
        -0.01,
    ]
    invalid = ["NaN", "inf", "1e999", "1d", "0x1p3", "12.5 est", "n/a", ".", "", None]
    assert set(apply(parse_number, "string", invalid)) == {None}


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(apply):
    assert apply(parse_time, "string", [str(SKIPPED_HOUR)]) == [SKIPPED_HOUR]
    invalid = [
        "2026-02-30 00:00:00",
        "2026-03-08",
        "2026-3-08 01:00:00",
        "2026-03-08T01:00:00",
    ]
    assert set(apply(parse_time, "string", invalid)) == {None}


def test_time_arithmetic_ignores_session_timezone(apply):
    def derive_time_fields(timestamp):
        seconds = clock.to_whole_units(
            clock.SECOND, clock.interval_since_epoch(timestamp)
        )
        return struct(
            clock.from_epoch(seconds),
            clock.to_fractional_units(
                clock.HOUR, clock.timestamp(datetime(2026, 3, 8, 4)) - timestamp
            ),
            clock.week_of(timestamp),
            clock.format_year_month(timestamp),
            clock.weekday_name(timestamp),
        )

    expected = (SKIPPED_HOUR, 1.5, date(2026, 3, 2), "2026-03", "Sunday   ")
    assert apply(derive_time_fields, "timestamp_ntz", [SKIPPED_HOUR]) == [expected]


def test_from_epoch_returns_null_on_overflow(apply):
    assert apply(clock.from_epoch, "bigint", [2**63 - 1, -(2**63)]) == [None, None]


def test_validates_timezone_names(apply):
    valid = ["Europe/Zurich", "UTC", "EST", "Etc/GMT+5"]
    invalid = [
        "europe/zurich",
        " UTC",
        "+02:00",
        "PST",
        "SystemV/EST5",
        "auto",
        "UCT,US/Alaska",
        "",
    ]
    assert all(apply(is_zone, "string", valid))
    assert not any(apply(is_zone, "string", invalid))


def test_converts_utc_to_local_time(apply):
    def localize_noon_utc(zone):
        return utc_to_local(
            clock.timestamp(datetime(2026, 6, 1, 12)), resolve_alias(zone)
        )

    local_times = apply(
        localize_noon_utc, "string", ["America/New_York", "EST", "Asia/Kolkata"]
    )
    assert [f"{time:%H:%M}" for time in local_times] == ["08:00", "07:00", "17:30"]


@pytest.mark.parametrize(
    ("measure", "units", "from_100_metric"),
    [
        ("temperature_2m", ["°F", "°C", "K"], 212),
        ("wind_speed_10m", ["mph", "km/h", "kn"], 62.137119),
        ("precipitation", ["inch", "mm", None], 3.937008),
    ],
)
def test_unit_conversions(apply, measure, units, from_100_metric):
    values = apply(
        lambda unit: CONVERSIONS[measure].apply(lit(100.0), unit), "string", units
    )
    assert values == [100, pytest.approx(from_100_metric), None]


def test_haversine_handles_antimeridian_and_pole(apply):
    def compute_distance(coords):
        return haversine_km(
            to_position(coords[0], coords[1]), to_position(coords[2], coords[3])
        )

    one_degree_km = pytest.approx(111.194927)
    point_pairs = [[0, 179.5, 0, -179.5], [89.5, 0, 89.5, 180], [40, -80, 40, -80]]
    assert apply(compute_distance, "array<double>", point_pairs) == [
        one_degree_km,
        one_degree_km,
        0,
    ]


def test_variant_accessors_respect_json_types(apply):
    def extract_typed_values(json_col):
        value = parse_json(json_col)
        return struct(
            variant.number(value), variant.variant_to_long(value), variant.text(value)
        )

    assert apply(extract_typed_values, "string", ["5", "2.5", '"5"']) == [
        (5, 5, None),
        (2.5, None, None),
        (None, None, "5"),
    ]
    assert set(
        apply(extract_typed_values, "string", ["true", "null", "[1]", "{}"])
    ) == {(None, None, None)}
