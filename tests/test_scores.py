"""Tests for the planting readiness and allergy risk scores and the eight flags."""

import numpy as np
import pytest

from envspark.functions.scores import DEFAULT_RULES, ScoringRules
from envspark.operators.scoring import add_scores_and_flags
from envspark.schemas import (
    DOUBLE,
    FLAGS,
    INT,
    MEASURES,
    POLLENS,
    columns_of_type,
    build_schema,
)
from envspark.sources.tables import replace_nan_with_null
from tests.builders import DEFAULT_MEASURES, NAN, create_df


@pytest.fixture
def score(spark):
    """Return a function that scores one row per dict of overrides to the default measures."""

    def score_rows(*overrides: dict, rules: ScoringRules = DEFAULT_RULES) -> list:
        rows = [
            {"number": i, **DEFAULT_MEASURES, **override}
            for i, override in enumerate(overrides)
        ]
        hourly_df = replace_nan_with_null(
            create_df(
                spark,
                rows,
                build_schema(number=INT, **columns_of_type(MEASURES, DOUBLE)),
            )
        )
        return sorted(add_scores_and_flags(hourly_df, rules).collect())

    return score_rows


def pollen_values(concentration: float | None) -> dict:
    return dict.fromkeys(POLLENS, concentration)


def get_raised_flags(row) -> set[str]:
    return {flag for flag in FLAGS if row[flag] == 1}


def test_scores_and_flags_for_default_measures(score):
    (row,) = score({})
    assert row.planting_readiness == pytest.approx(32 + 18 + 14 + 12)
    assert row.allergy_risk == pytest.approx(5 + 3 + 6)
    assert get_raised_flags(row) == {"best_overall_day_flag"}


@pytest.mark.parametrize(
    ("flag", "just_short", "just_enough"),
    [
        ("high_wind_flag", {"wind_speed_10m": 15}, {"wind_speed_10m": 15.01}),
        (
            "rain_expected_flag",
            {"precipitation_probability": 50},
            {"precipitation_probability": 50.01},
        ),
        (
            "soil_too_wet_flag",
            {"soil_moisture_0_to_1cm": 0.35},
            {"soil_moisture_0_to_1cm": 0.351},
        ),
        ("poor_air_quality_flag", {"us_aqi": 100}, {"us_aqi": 100.01}),
        ("high_pollen_flag", pollen_values(150), pollen_values(150.01)),
        ("heat_stress_flag", {"temperature_2m": 84.99}, {"temperature_2m": 85}),
        (
            "respiratory_risk_flag",
            {"pm2_5": 0, "ozone": 0, **pollen_values(199.9)},
            {"pm2_5": 0, "ozone": 0, **pollen_values(200)},
        ),
        (
            "best_overall_day_flag",
            {"pm2_5": 35, "ozone": 70, **pollen_values(0.1)},
            {"pm2_5": 35, "ozone": 70, **pollen_values(0)},
        ),
        (
            "best_overall_day_flag",
            {"soil_temperature_0cm": 65.74},
            {"soil_temperature_0cm": 65.75},
        ),
    ],
)
def test_flag_thresholds(score, flag, just_short, just_enough):
    assert [row[flag] for row in score(just_short, just_enough)] == [0, 1]


def test_only_rain_wind_and_poor_air_block_best_overall_flag_when_scores_qualify(score):
    ideal_soil = {"soil_temperature_0cm": 80, "soil_moisture_0_to_1cm": 0}
    warnings = [
        {"precipitation_probability": 51},
        {"wind_speed_10m": 16},
        {"us_aqi": 101},
        {"temperature_2m": 99},
        {"soil_moisture_0_to_1cm": 0.4},
    ]
    rows = score(*(ideal_soil | warning for warning in warnings))
    assert all(row.planting_readiness >= 65 for row in rows)
    assert [row.best_overall_day_flag for row in rows] == [0, 0, 0, 1, 1]


@pytest.mark.parametrize("missing", [None, NAN])
def test_missing_values_produce_null_scores_and_no_flags(score, missing):
    (row,) = score(dict.fromkeys(MEASURES, missing))
    assert (row.planting_readiness, row.allergy_risk) == (None, None)
    assert [row[flag] for flag in FLAGS] == [0] * 8


def test_null_pollen_is_treated_as_zero(score):
    all_null, birch_only = score(
        pollen_values(None), pollen_values(None) | {"birch_pollen": 600}
    )
    assert all_null.allergy_risk == pytest.approx(8)
    assert birch_only.allergy_risk == pytest.approx(8 + 30)


def test_readiness_is_clamped_but_rain_term_is_not(score):
    rows = score(
        *(
            {"precipitation_probability": probability}
            for probability in (150, 9000, -9000)
        )
    )
    assert [row.planting_readiness for row in rows] == pytest.approx([58 - 10, 0, 100])


def test_scores_match_linear_interpolation_on_random_inputs(score):
    rng = np.random.default_rng(1)
    values = {
        name: rng.uniform(-0.5, 6, 300) * DEFAULT_MEASURES[name] for name in MEASURES
    }
    values["soil_temperature_0cm"] = rng.uniform(40, 90, 300)
    values["grass_pollen"] *= 10
    rows = score(*({name: values[name][i] for name in MEASURES} for i in range(300)))

    expected_readiness = (
        np.interp(values["soil_temperature_0cm"], [50, 80], [0, 40])
        + np.interp(values["precipitation_probability"], [-100, 100], [40, 0])
        + np.interp(values["wind_speed_10m"], [0, 20], [20, 0])
        + np.interp(values["soil_moisture_0_to_1cm"], [0, 0.5], [20, 0])
    )
    expected_risk = (
        np.interp(values["pm2_5"], [0, 35], [0, 25])
        + np.interp(values["ozone"], [0, 70], [0, 15])
        + np.interp(sum(values[name] for name in POLLENS), [0, 1200], [0, 60])
    )
    assert [row.planting_readiness for row in rows] == pytest.approx(
        expected_readiness.clip(0, 100)
    )
    assert [row.allergy_risk for row in rows] == pytest.approx(expected_risk)


def test_custom_rules_override_defaults(score):
    (row,) = score({}, rules=ScoringRules(high_wind_above=5, pollen_points=0))
    assert row.allergy_risk == pytest.approx(8)
    assert get_raised_flags(row) == {"high_wind_flag"}


def test_unknown_flag_raises_value_error():
    with pytest.raises(ValueError, match="frost_flag"):
        DEFAULT_RULES.raises("frost_flag")
