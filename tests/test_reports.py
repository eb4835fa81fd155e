"""One small test case per report, with hand-calculated expected results.

Rows default to favorable conditions: readiness 76, allergy risk 14, 70 degrees Fahrenheit, AQI 20.
"""

from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from envspark.jobs import JOBS
from envspark.schemas import AIR, POLLENS, SUB_INDICES, WEATHER
from tests.builders import NAN, air_row, to_datetime, response_row, site_row, weather
from tests.compare import collect_sorted

MAY_1, MAY_2, MAY_3 = (date(2026, 5, day) for day in (1, 2, 3))
NEW_YORK = "America/New_York"
DST_END = datetime(2025, 11, 2, 6)
HOURS_AROUND_DST_END = [DST_END + timedelta(hours=offset) for offset in (-2, -1, 0, 1)]
NO_POLLEN = dict.fromkeys(POLLENS)
# Raises the allergy risk to 68.
HEAVY_POLLEN = dict.fromkeys(POLLENS, 200)


class ReportCase(NamedTuple):
    """Input tables and the expected sorted output rows after applying the `where` filter."""

    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"


def with_default_air(
    *weather_rows: dict, **tables: list[dict]
) -> dict[str, list[dict]]:
    join_keys = {
        (row["valid_at"], row["run_at"], row["location_id"]) for row in weather_rows
    }
    return {
        "weather_hours": list(weather_rows),
        "air_hours": [air_row(*key) for key in join_keys],
        **tables,
    }


def windy_row(*args, **overrides) -> dict:
    """Build a weather row that sets the high wind flag and has readiness 62."""
    return weather(*args, wind_speed_10m=20, **overrides)


def rainy(hour: int, inches: float | None) -> dict:
    return weather(hour, precipitation=inches)


GARDEN_CASES = {
    "daily_garden_outlook": ReportCase(
        with_default_air(
            weather(0, run=-1, temperature_2m=10),
            weather(0, precipitation=0.25),
            windy_row(1, temperature_2m=90, precipitation=0.5),
            weather(2, temperature_2m=NAN, wind_speed_10m=None),
        ),
        [(1, MAY_1, 3, 70, 90, 0.75, 69, 14, 20, 1, 0, 0, 0, 0, 1, 0, 1)],
    ),
    "best_planting_windows": ReportCase(
        with_default_air(
            *map(weather, (0, 1, 3, 4, 22, 23, 24, 26)), windy_row(2), windy_row(25)
        ),
        [(1, to_datetime(22), to_datetime(24), to_datetime(22), 3, 76, 14)],
    ),
    "best_days_per_site": ReportCase(
        with_default_air(
            *map(weather, (1, 50, 51, 72)), weather(30, wind_speed_10m=0), windy_row(0)
        ),
        [
            (1, 1, MAY_3, 2, 76, to_datetime(50), None),
            (1, 2, MAY_2, 1, 82, to_datetime(30), None),
            (1, 3, MAY_1, 1, 76, to_datetime(1), None),
        ],
    ),
    "next_good_hour": ReportCase(
        with_default_air(
            windy_row(0), weather(900), windy_row(901), weather(1, site=2)
        ),
        [
            (1, to_datetime(0), to_datetime(900), to_datetime(900), 76, 900),
            (1, to_datetime(900), to_datetime(900), to_datetime(900), 76, 0),
            (1, to_datetime(901), None, None, None, None),
        ],
        "location_id = 1",
    ),
    "best_hour_blockers": ReportCase(
        with_default_air(
            weather(0),
            windy_row(1),
            windy_row(site=2),
            weather(2, soil_temperature_0cm=None),
        ),
        [
            (False, False, False, False, False, 1, 1, 0, 0.25),
            (True, False, False, False, False, 1, 1, 1, 0.25),
            (True, False, False, True, False, 2, 2, 0, 0.5),
        ],
    ),
    "best_threshold_sensitivity": ReportCase(
        with_default_air(
            weather(0),
            weather(1),
            weather(24, soil_temperature_0cm=68),
            windy_row(site=2),
        ),
        [
            *((min_readiness, 30, 3, 1, 2) for min_readiness in (55, 60, 65)),
            (70, 30, 2, 1, 1),
            (75, 30, 2, 1, 1),
        ],
        "max_allergy = 30",
    ),
    "star_calendar_rollup": ReportCase(
        with_default_air(
            *[weather(0)] * 3, windy_row(24), weather(site=9), locations=[site_row(1)]
        ),
        [
            (1, "2026-05", "month", 4, 72.5, 14, 3, 0),
            (1, "2026-05-01", "day", 3, 76, 14, 3, 0),
            (1, "2026-05-02", "day", 1, 62, 14, 0, 0),
            (1, "all", "all", 4, 72.5, 14, 3, 0),
        ],
    ),
    "star_weekday_hour_profile": ReportCase(
        with_default_air(
            *[weather(5)] * 3,
            windy_row(173, site=2),
            locations=[site_row(1), site_row(2)]
        ),
        [("unknown", "Friday   ", 5, 4, 2, 0.75, 72.5, 14)],
    ),
}

AIR_HEALTH_CASES = {
    "allergy_alert_episodes": ReportCase(
        {
            "air_hours": [
                *(air_row(hour, **HEAVY_POLLEN) for hour in (0, 7)),
                air_row(1),
                air_row(3, pm2_5=35, us_aqi=101, **HEAVY_POLLEN),
            ]
        },
        [
            (1, to_datetime(0), to_datetime(3), 2, 88, to_datetime(3), 1),
            (1, to_datetime(7), to_datetime(7), 1, 68, to_datetime(7), 0),
        ],
    ),
    "worst_allergy_sites_daily": ReportCase(
        {
            "air_hours": [
                *(air_row(site=n) for n in range(1, 13)),
                air_row(1, site=12, **HEAVY_POLLEN),
            ],
            "locations": [site_row(12, location_name="Meadow")],
        },
        [
            (MAY_1, 1, 12, "Meadow", 68, 1),
            *((MAY_1, n + 1, n, None, 14, 0) for n in range(1, 10)),
        ],
    ),
    "weekly_pollen_leaders": ReportCase(
        {
            "air_hours": [
                air_row(0, **NO_POLLEN | {"grass_pollen": 10, "birch_pollen": 30}),
                air_row(1, **NO_POLLEN | {"grass_pollen": 30}),
            ]
        },
        [
            (1, date(2026, 4, 27), "birch", 1, 30, 30, to_datetime(0), 1),
            (1, date(2026, 4, 27), "grass", 2, 20, 30, to_datetime(1), 2),
        ],
    ),
    "dominant_pollutant_hours": ReportCase(
        {
            "air_hours": [
                air_row(0),
                air_row(1, us_aqi_ozone=150, us_aqi=149),
                air_row(2, **dict.fromkeys(SUB_INDICES)),
            ]
        },
        [
            (1, "ozone", 1, 1, 150, 1),
            (1, "pm2_5", 1, 0, 20, 0),
            (1, "unknown", 1, 0, None, 0),
        ],
    ),
    "rolling_air_exposure": ReportCase(
        {
            "air_hours": [
                air_row(0, pm2_5=1, ozone=4),
                air_row(7, pm2_5=3),
                air_row(24, pm2_5=9, ozone=None),
            ]
        },
        [
            (1, to_datetime(0), 1, 1, 4, 1),
            (1, to_datetime(7), 2, 2, 9, 2),
            (1, to_datetime(24), 6, 2, None, 0),
        ],
    ),
    "weather_air_correlations": ReportCase(
        {
            "weather_hours": [weather(n, temperature_2m=n) for n in (1, 2, 3)],
            "air_hours": [
                air_row(1, ozone=1, pm2_5=9),
                air_row(2, ozone=3),
                air_row(3, ozone=2, pm2_5=NAN),
            ],
        },
        [
            ("temperature_2m", "ozone", 3, 0.5),
            ("temperature_2m", "pm10", 3, None),
            ("temperature_2m", "pm2_5", 2, -1),
        ],
        "weather_variable = 'temperature_2m' AND air_variable IN ('ozone', 'pm10', 'pm2_5')",
    ),
}

REVISION_CASES = {
    "weather_flag_history": ReportCase(
        {
            "weather_hours": [
                weather(9, 0),
                weather(9, 1),
                windy_row(9, 2),
                windy_row(9, 2),
                weather(9, 3),
            ]
        },
        [
            (1, to_datetime(9), 1, 0, 0, 0, 0, to_datetime(0), to_datetime(2), 2),
            (1, to_datetime(9), 2, 1, 0, 0, 0, to_datetime(2), to_datetime(3), 1),
            (1, to_datetime(9), 3, 0, 0, 0, 0, to_datetime(3), None, 1),
        ],
    ),
    "day_ahead_forecast": ReportCase(
        {
            "weather_hours": [
                weather(24, -1),
                windy_row(24, 0),
                weather(24, 1),
                weather(23, 0),
            ]
        },
        [
            (1, to_datetime(23), to_datetime(0), 76, None, None, None),
            (1, to_datetime(24), to_datetime(1), 76, to_datetime(0), 62, 14),
        ],
    ),
    "run_to_run_revisions": ReportCase(
        {
            "weather_hours": [
                *(weather(hour, 0) for hour in (4, 5, 6)),
                weather(5, 1, temperature_2m=71, precipitation_probability=51),
                weather(6, 1, temperature_2m=65),
                weather(7, 1),
                weather(4, 2),
            ]
        },
        [
            (1, to_datetime(1), to_datetime(0), 2, 1, 3, 5, 1),
            (1, to_datetime(2), to_datetime(1), 0, 1, None, None, 0),
        ],
    ),
    "forecast_drift_by_lead": ReportCase(
        {
            "air_hours": [
                air_row(30, run, ozone=ozone)
                for run, ozone in {0: 11, 6: 3, 7: 12, 31: 99, 32: 10}.items()
            ]
        },
        [("ozone", 0, 1, 2, 2, 2), ("ozone", 1, 2, -3, 4, 5)],
        "variable = 'ozone'",
    ),
    "rain_probability_reliability": ReportCase(
        {
            "weather_hours": [
                weather(72, 0),
                weather(72, 1, precipitation_probability=100),
                weather(72, 2, precipitation=0.1),
                weather(5, 1, precipitation_probability=90),
                weather(5, 2),
            ]
        },
        [("far", 10, 1, 0.1, 1, 0.81), ("near", 90, 2, 0.95, 0.5, 0.405)],
    ),
    "temperature_bias_by_site": ReportCase(
        {
            "weather_hours": [
                *(
                    weather(3, run, temperature_2m=n)
                    for run, n in enumerate((77, 75, 73, 70))
                ),
                *(weather(3, run, site=2, temperature_2m=70 + run) for run in (0, 2)),
            ]
        },
        [(1, 3, 1, 2, (83 / 3) ** 0.5, 0), (2, 1, None, None, 2, None)],
    ),
}

AUDIT_CASES = {
    "feed_coverage_report": ReportCase(
        {
            "weather_hours": [*map(weather, (0, 0, 1, 2)), weather(run=1)],
            "air_hours": [air_row(1), air_row(3)],
        },
        [
            (1, to_datetime(0), 1, 2, 1, to_datetime(1), "partial"),
            (1, to_datetime(1), 0, 1, 0, None, "no_air"),
        ],
    ),
    "clock_change_audit": ReportCase(
        {
            "weather_hours": [
                weather(hour, zone=NEW_YORK) for hour in HOURS_AROUND_DST_END * 2
            ],
            "air_hours": [
                air_row(hour, zone=NEW_YORK) for hour in HOURS_AROUND_DST_END
            ],
        },
        [
            (
                1,
                to_datetime(0),
                DST_END,
                datetime(2025, 11, 2, 1),
                -4 * 3600,
                -5 * 3600,
                "back",
                4,
                2,
            )
        ],
    ),
    "feed_freshness": ReportCase(
        {
            "locations": [site_row(1)],
            "weather_responses": [
                response_row(WEATHER, run, error="down" if run else None)
                for run in (-1, 0, 2, 2)
            ],
            "air_responses": [response_row(AIR, run=3, site=9)],
        },
        [
            (1, "air", None, None, 0, True),
            (1, "weather", to_datetime(0), 3 * 3600 + 30, 1, False),
        ],
    ),
    "flags_after_fill_audit": ReportCase(
        with_default_air(windy_row(0), weather(1, wind_speed_10m=None), weather(2)),
        [("best_overall_day_flag", 3, 1, 0, 0), ("high_wind_flag", 3, 1, 1, 0)],
        "published_rows > 0",
    ),
    "implausible_values": ReportCase(
        {
            "air_hours": [
                air_row(n, ozone=value) for n, value in enumerate((-1, 0, NAN, 50, 51))
            ]
            * 2,
            "variable_catalog": [
                {"variable": "ozone", "min_value": 0, "max_value": 50}
            ],
        },
        [
            (1, to_datetime(0), to_datetime(0), "ozone", -1, "low", 0),
            (1, to_datetime(0), to_datetime(4), "ozone", 51, "high", 50),
        ],
    ),
    "weather_outliers": ReportCase(
        {
            "weather_hours": [
                *(weather(0, run, temperature_2m=69 + run % 3) for run in range(18)),
                weather(0, 18, temperature_2m=64),
                *[weather(24, temperature_2m=77)] * 40,
                weather(1, temperature_2m=500),
            ]
        },
        [(1, to_datetime(0), to_datetime(24), "temperature_2m", 77, 70, 1)],
    ),
}

PROFILE_CASES = {
    "profile_merged_columns": ReportCase(
        with_default_air(*[rainy(0, 1)] * 3, rainy(1, 5), rainy(2, NAN)),
        [("precipitation", 4, 2, 2, 1, 1, 1, 2, 5)],
        "column_name = 'precipitation'",
    ),
    "profile_text_columns": ReportCase(
        {
            "locations": [
                site_row(n, location_name=name)
                for n, name in enumerate([*"bBbB", "", None])
            ]
        },
        [
            ("locations", "location_name", 5, 3, "B", 2),
            ("locations", "timezone", 0, 0, None, None),
        ],
        "table_name = 'locations'",
    ),
    "null_count_report": ReportCase(
        with_default_air(
            weather(0), rainy(1, None), *[weather(run=1, precipitation=NAN)] * 2
        ),
        [("precipitation", 4, 3, 1, 2)],
        "null_count > 0",
    ),
    "duplicate_row_report": ReportCase(
        {
            "weather_hours": [*[weather(0)] * 2, windy_row(1, date=to_datetime(0))],
            "air_hours": [air_row(0)] * 3,
        },
        [(1, 9, 2, 7, 1)],
    ),
    "missing_value_spans": ReportCase(
        {
            "weather_hours": list(
                map(rainy, range(0, 12, 2), (None, 1, NAN, None, 2, None))
            )
        },
        [
            (
                1,
                to_datetime(0),
                "precipitation",
                to_datetime(0),
                to_datetime(0),
                1,
                None,
                1,
                "leading",
            ),
            (
                1,
                to_datetime(0),
                "precipitation",
                to_datetime(4),
                to_datetime(6),
                2,
                1,
                2,
                "inner",
            ),
            (
                1,
                to_datetime(0),
                "precipitation",
                to_datetime(10),
                to_datetime(10),
                1,
                2,
                None,
                "trailing",
            ),
        ],
    ),
}

CASES = GARDEN_CASES | AIR_HEALTH_CASES | REVISION_CASES | AUDIT_CASES | PROFILE_CASES


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, data, name):
    case = CASES[name]
    actual = collect_sorted(JOBS[name](spark, data(**case.tables)).filter(case.where))
    assert list(map(_round_floats, actual)) == list(map(_round_floats, case.rows))


def _round_floats(row: tuple) -> tuple:
    return tuple(
        round(value, 6) if isinstance(value, float) else value for value in row
    )
