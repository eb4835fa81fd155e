"""Feature expressions. Each is numeric and non-null, even when measures are missing.

They are SQL strings rather than Columns because they are saved as part of the model.
"""

from __future__ import annotations

from collections.abc import Iterable

# Readings outside these ranges are sensor sentinel values or unit errors; treat them as missing.
PHYSICAL_RANGES = {
    "temperature_2m": (-80, 135),
    "relative_humidity_2m": (0, 100),
    "precipitation_probability": (0, 100),
    "precipitation": (0, 12),
    "wind_speed_10m": (0, 150),
    "soil_temperature_0cm": (-80, 170),
    "soil_moisture_0_to_1cm": (0, 1),
}


def impute_zero_sql(measure: str) -> str:
    """Return a SQL expression that replaces missing or out-of-range values with 0."""
    return f"IF({_in_range_sql(measure)}, {measure}, 0)"


def build_measure_features(measures: Iterable[str]) -> dict[str, str]:
    """Build zero-imputed measures with presence indicators, so a model can learn fill values."""
    features = {}
    for measure in measures:
        features[f"{measure}_or_zero"] = impute_zero_sql(measure)
        features[f"has_{measure}"] = f"IF({_in_range_sql(measure)}, 1, 0)"
    return features


def build_time_of_day_features() -> dict[str, str]:
    """Encode the local hour cyclically (24h and 12h periods), so 23:00 is adjacent to midnight."""
    return {
        f"{trig_fn}_{period}h": f"{trig_fn}(2 * pi() * hour(date) / {period})"
        for period in (24, 12)
        for trig_fn in ("sin", "cos")
    }


def build_interaction_features(
    name: str, factor: str, features: dict[str, str]
) -> dict[str, str]:
    """Build interaction terms by multiplying each feature by ``factor``."""
    return {
        f"{feature}_by_{name}": f"({sql}) * {factor}"
        for feature, sql in features.items()
    }


def _in_range_sql(measure: str) -> str:
    low, high = PHYSICAL_RANGES[measure]
    return f"{measure} BETWEEN {low} AND {high}"
