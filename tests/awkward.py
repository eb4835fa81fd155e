"""A small dataset consisting mostly of edge cases.

All data is synthetic, and the CSV files and payload bodies are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from envspark.schemas import AIR, FEEDS, POLLENS, WEATHER, Feed
from tests.builders import (
    NAN,
    to_datetime,
    csv_file_row,
    hour_row,
    payload_row,
    response_row,
    site_row,
)

# Values at and near each threshold, plus implausible outliers.
_BOUNDARY_VALUES = {
    "temperature_2m": (60.0, 61.5, 62.0, 84.9, 85.0, -99.0),
    "precipitation_probability": (0.0, 0.0, 10.0, 50.0, 51.0, 100.0, 120.0, -1.0),
    "precipitation": (0.0, -0.0, 0.01, -0.004),
    "wind_speed_10m": (0.0, 2.0, 3.0, 15.0, 15.01, 199.9),
    "soil_temperature_0cm": (50.0, 77.0, 78.5, 80.0, 80.0, 188.0),
    "soil_moisture_0_to_1cm": (-0.01, 0.1, 0.1, 0.35, 0.36, 1.25),
    "pm2_5": (0.0, 21.0, 35.0, 90.0),
    "ozone": (0.0, 35.0, 70.0, 71.0),
    "us_aqi": (2.5, 3.5, 40.0, 40.0, 100.0, 100.5, 3e9),
    "carbon_monoxide": (0.1,),
}
_NEW_YORK = "America/New_York"
_INVALID_TIMEZONES = (None, "", "auto", "utc", " UTC", "+02:00", "PST", "SystemV/EST5")
_SITES_WITHOUT_POLLEN = (4, 5, 6, 8, 10, 12)

# (location ID, time zone, run time, first hour, number of hours)
_RUNS = [
    (1, _NEW_YORK, datetime(2025, 11, 2, 1, 30), datetime(2025, 11, 2, 2), 9),
    (1, _NEW_YORK, datetime(2026, 3, 8, 2, 30), datetime(2026, 3, 8, 1), 12),
    *(
        (1, _NEW_YORK, to_datetime(200 + 6 * n), to_datetime(330), 12)
        for n in range(26)
    ),
    (
        2,
        "Australia/Sydney",
        datetime(2026, 4, 4, 1, 2, 3, 456789),
        datetime(2026, 4, 4, 12),
        8,
    ),
    (
        2,
        "Australia/Sydney",
        datetime(2026, 4, 4, 1, 2, 3, 456790),
        datetime(2026, 4, 4, 13),
        8,
    ),
    (3, "Asia/Kolkata", to_datetime(0), to_datetime(0.5), 30),
    (3, "UTC", to_datetime(5), to_datetime(20), 30),
    (-7, "UTC", datetime(2026, 3, 7, 2), datetime(2026, 3, 7, 20), 12),
    (2**62, "UTC", datetime(2026, 6, 4), datetime(2026, 6, 5, 20), 8),
    (2**62, "UTC", datetime(2026, 6, 8), datetime(2026, 6, 7, 20), 8),
    (99, "UTC", to_datetime(336), to_datetime(330), 220),
    *(
        (location_id, _NEW_YORK, to_datetime(335.9), to_datetime(330), 60)
        for location_id in range(4, 15)
    ),
]


def tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        **{feed.hours_table: _make_hours(feed, rng) for feed in FEEDS},
        **{feed.responses_table: _make_responses(feed, rng) for feed in FEEDS},
        "csv_files": _make_csv_files(),
        "api_payloads": _make_payloads(),
        "locations": _make_locations(),
        "site_registrations": _make_registrations(),
        "late_hours": _make_late_hours(),
        "variable_catalog": _make_catalog(),
    }


def _random_measures(feed: Feed, rng: Random) -> dict:
    pollen = rng.choice((0.0, 0.0, 12.5, 150.0, 200.0, 900.0))
    return {
        name: (
            rng.choice((None, NAN))
            if rng.random() < 0.08
            else rng.choice(
                _BOUNDARY_VALUES.get(
                    name, (pollen,) if name in POLLENS else (20.0, 40.0, 100.5)
                )
            )
        )
        for name in feed.measures
    }


def _make_hours(feed: Feed, rng: Random) -> list[dict]:
    rows = [hour_row(feed, 3, run=900 + len(feed.name), site=3)]
    for location_id, zone, run, first_hour, num_hours in _RUNS:
        for step in range(num_hours):
            values = _random_measures(feed, rng)
            if feed is AIR and location_id in _SITES_WITHOUT_POLLEN:
                values.update(dict.fromkeys(POLLENS, NAN))
            if feed is WEATHER and location_id == 13:
                values["soil_temperature_0cm"] = None
            row = hour_row(
                feed,
                first_hour + timedelta(hours=step),
                run,
                location_id,
                zone,
                **values,
            )
            rows += [row] * rng.choice((0, 2, 3, *[1] * 20))
    # A local hour repeated at the end of DST with identical values, and an hour with all-null measures.
    for hour in (5, 6):
        valid_at = datetime(2025, 11, 2, hour)
        rows.append(hour_row(feed, valid_at, datetime(2025, 11, 1), 15, _NEW_YORK))
    rows.append(hour_row(feed, site=16, **dict.fromkeys(feed.measures)))
    # Streaks of two, three and eight favorable hours, spanning midnight and a DST transition.
    for step in (0, 1, 3, 4, 5, *range(7, 15)):
        valid_at = datetime(2026, 3, 7, 20) + timedelta(hours=step)
        rows.append(hour_row(feed, valid_at, datetime(2026, 3, 7), 17, _NEW_YORK))
    rng.shuffle(rows)
    return rows


def _make_responses(feed: Feed, rng: Random) -> list[dict]:
    def random_response(steps: int, **overrides) -> dict:
        hours = [_random_measures(feed, rng) for _ in range(steps)]
        measure_arrays = {
            name: [hour[name] for hour in hours] for name in feed.measures
        }
        return response_row(feed, steps=steps, **{**measure_arrays, **overrides})

    last_measure = feed.measures[-1]
    faults = [
        {"error": "status 500"},
        {"error": "", "hourly": None},
        {"hourly": None},
        *({"timezone": zone} for zone in _INVALID_TIMEZONES),
        {"interval_seconds": 0},
        {"interval_seconds": -3600},
        {"time_start": None},
        {"time_end": 0},
        {"time_start": -(2**63), "time_end": 2**63 - 1},
        {last_measure: None},
        {last_measure: [1.0]},
        {last_measure: [1.0] * 4},
    ]
    before_dst_end = datetime(2025, 11, 2, 2)
    rows = [
        random_response(
            8, site=1, run=before_dst_end, start=before_dst_end, timezone=_NEW_YORK
        ),
        random_response(
            8,
            site=2,
            run=400,
            start=datetime(2026, 4, 4, 12),
            timezone="Australia/Sydney",
        ),
        random_response(
            9, site=4, run=datetime(2026, 3, 8, 2, 15), start=datetime(2026, 3, 8)
        ),
        random_response(5, site=5, run=335.9, start=388),
        random_response(5, site=6, run=400, start=388, interval=10800, timezone="EST"),
        random_response(
            3, site=7, run=400, time_start=0, time_end=7201, timezone="ROC"
        ),
        random_response(4, site=50, run=1, landed_at=to_datetime(2)),
        random_response(
            4, site=50, run=2, landed_at=to_datetime(3) + timedelta(microseconds=1)
        ),
        random_response(2, site=50, run=3, start=100 * len(feed.name)),
        random_response(2, site=50, run=4 + len(feed.name)),
        random_response(2, site=8, run=433, landed_at=to_datetime(601)),
        *(
            random_response(3, site=9, run=run, **fault)
            for run, fault in enumerate(faults, len(feed.name))
        ),
        random_response(3, site=9, run=5.5),
        *(
            random_response(3, site=location_id, run=500, error="timed out")
            for location_id in (9, 10)
        ),
    ]
    return rows + rows[::3]


def _make_csv_files() -> list[dict]:
    ts1, ts2, ts3 = (f"2026-03-08 0{hour}:00:00" for hour in (1, 2, 3))
    valid_numbers = ("1", " 1.5 ", "+.5", "5.", "-1E-2")
    cells = (
        *valid_numbers,
        "1e999",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "\t1",
        "١",
        "  ",
        ".",
    )
    invalid_dates = ("", "2026-02-30 00:00:00", "2026-03-08 24:00:00")
    malformed_dates = (
        "2026-3-08 01:00:00",
        "2026-03-08T01:00:00",
        "2026-03-08",
        f"{ts1}.5",
    )
    dates = (*invalid_dates, *malformed_dates, f"{ts1}\r\r", f" {ts1} ")
    unnormalized_header = "\u00a0Wind--Speed 10M ,DATE, precipitation\t,notes"
    weather_files = [
        f"\n\r\n{unnormalized_header}\r\n16,{ts1},,x\n\n16,{ts1},,x\n2,{ts2},0,",
        "date,temperature_2m\n" + "".join(f"{ts2},{cell}\n" for cell in cells),
        "temperature_2m,date\n" + "".join(f"1,{date}\n" for date in dates),
        f"date,temperature_2m\n{ts1}\n{ts1},1,2\n \n,\n{ts3},3\r",
        "",
        "\n\r\n" * 20_000,
        "date,temperature_2m",
        f"date,Temperature 2m,temperature_2m\n{ts1},1,2",
        f"date,,\n{ts1},1,2",
        f"\ufeffdate,temperature_2m\n{ts1},1",
        f"a,a\n{ts1},1",
        f"date,,pm2.5,ozone, A--B  c_ ,ÉTÉ\n{ts1},1,2,3,4,5",
    ]
    air_file = (
        f"ozone,date,PM2 5,grass_pollen\n,{ts3},,\nn/a,{ts2},,\n70,{ts1},,\n 70,{ts1},,\n"
        f"70.0,{ts1},35,\n,{ts2},1,\n"
    )
    return [
        *(csv_file_row(content, run=run) for run, content in enumerate(weather_files)),
        *(csv_file_row(air_file, feed="air", run=run) for run in (0, 0, 1, 50)),
        csv_file_row(weather_files[0], run=0),
        csv_file_row(weather_files[3], feed="Weather"),
    ]


def _make_payloads() -> list[dict]:
    def make_body(units: object = None, **hourly) -> str:
        return json.dumps(
            {"hourly": hourly, "timezone": "Europe/Zurich", "hourly_units": units}
        )

    metric_units = {
        "temperature_2m": "°C",
        "wind_speed_10m": "km/h",
        "precipitation": "mm",
    }
    edge_case_units = {
        "temperature_2m": 5,
        "wind_speed_10m": "kn",
        "soil_temperature_0cm": "°F",
        "us_aqi": "",
    }
    times = [1772935200, "1772938800", None, 1772942400.0, -3600, True, [1], 0]
    mixed_values = [10, 2.5, 1e30, "3", None, [1], {"a": 1}, False]
    bodies = [
        make_body(
            metric_units,
            time=times,
            **dict.fromkeys((*WEATHER.measures, "us_aqi"), mixed_values),
        ),
        make_body(
            edge_case_units,
            time=[1, 2],
            **dict.fromkeys((*WEATHER.measures, "pm2_5"), [1e-7, -40]),
        ),
        make_body(
            metric_units,
            time=[1, 2],
            temperature_2m=[1],
            us_aqi=[None],
            extra=["a", "b", "c"],
        ),
        make_body(
            metric_units,
            time=[1],
            temperature_2m="[1]",
            Wind_Speed_10m=[1],
            precipitation=None,
        ),
        make_body(time=[]),
        make_body(time=[1]).replace("Zurich", "Z\\u00fcrich"),
        make_body(time={"0": 1}),
        f" \n{make_body(metric_units, time=[5], temperature_2m=[100])}\n",
        make_body(time=[1]) + " trailing",
        make_body(time=[1]) + "]",
        make_body(time=[1]) + ",1",
        make_body(time=[1])[:-1],
        f"[{make_body(time=[1])}]",
        '{"error": true, "reason": "no such place", "timezone": 3}',
        '{"Timezone": "UTC", "reason": null, "hourly": [1]}',
        "{'timezone': 'UTC'}",
        '{"latitude": "40", "longitude": -80}',
        '{"latitude": 40.1, "longitude": -80, "elevation": 12, "timezone": "America\\/New_York"}',
        '{"latitude": 90.5, "longitude": 0}',
        '{"latitude": -90, "longitude": 180, "elevation": "high"}',
        *("{}", "null", '"text"', "", "<html></html>", None),
    ]
    rows = [
        (body, feed.name, to_datetime(run))
        for feed in FEEDS
        for run, body in enumerate(bodies)
    ]
    rows += [
        (bodies[0], feed, run)
        for feed in ("weather", "air", "soil")
        for run in (to_datetime(0), None)
    ]
    return [
        payload_row(40 - 3 * index, body, feed, extracted_at=run)
        for index, (body, feed, run) in enumerate(rows)
    ]


def _make_locations() -> list[dict]:
    return [
        site_row(
            1, 40.0, -80.0, location_name="🌱" * 101, timezone=_NEW_YORK, elevation=20.0
        ),
        site_row(2, -0.5, -0.5, location_name="x" * 100, timezone="unknown"),
        site_row(3, None, 77.0, location_name=""),
        site_row(4, 40.0, -80.0, location_name=' Plot, "A" ', timezone=_NEW_YORK),
        site_row(5, 40.17, -80.0, location_name="\U0001f600"),
        site_row(6, 40.34, -80.0, location_name="\U0001f600"),
        site_row(7, 10.0, 179.95, location_name="Ａ", timezone=""),
        site_row(8, 10.0, -180.0, location_name="Ａ"),
        site_row(9, 90.0, 0.0),
        site_row(10, 89.9, 170.0),
        site_row(11, 40.0, -80.0),
        site_row(12, NAN, -80.0),
        site_row(13, 95.0, -80.0),
        site_row(-7, 40.0, 280.0),
        site_row(2**62, 0.0, 0.0),
        site_row(500, 40.25, -80.0),
    ]


def _make_registrations() -> list[dict]:
    times = {
        2: to_datetime(336),
        3: to_datetime(335.9),
        99: to_datetime(400),
        500: to_datetime(400),
    }
    return [
        {"location_id": location_id, "registered_at": time}
        for location_id, time in times.items()
    ]


def _make_late_hours() -> list[dict]:
    entries = [
        *[(3, to_datetime(0), "air", to_datetime(8), to_datetime(12), to_datetime(336))]
        * 2,
        (3, to_datetime(0), "weather", to_datetime(11), None, to_datetime(335)),
        (3, to_datetime(5), "weather", None, to_datetime(25), to_datetime(500)),
        (4, to_datetime(335.9), "air", None, None, to_datetime(337)),
        (5, to_datetime(335.9), "soil", None, None, to_datetime(337)),
    ]
    columns = ("location_id", "run_at", "feed", "first_date", "last_date", "arrived_at")
    return [dict(zip(columns, entry, strict=True)) for entry in entries]


def _make_catalog() -> list[dict]:
    entries = [
        ("temperature_2m", "weather", "°F", -80.0, 85.0),
        ("wind_speed_10m", "weather", "mph", NAN, 150.0),
        ("precipitation", "weather", "inch", 0.0, NAN),
        ("soil_moisture_0_to_1cm", "air", "share", None, 1.0),
        ("us_aqi", "air", "index", 50.0, 10.0),
        ("Ozone", "air", "ppb", 1.0, 2.0),
        ("notes", "weather", "text", None, None),
        ("depth", "snow", "cm", None, None),
    ]
    columns = ("variable", "feed", "unit", "min_value", "max_value")
    return [{**dict(zip(columns, entry)), "description": ""} for entry in entries]
