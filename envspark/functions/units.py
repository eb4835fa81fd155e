"""Conversion of weather measures to Fahrenheit, miles per hour and inches."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

KM_PER_MILE = 1.609344
MM_PER_INCH = 25.4


class UnitConversion(NamedTuple):
    """A metric-to-US conversion, with the unit labels used by the API."""

    us_unit: str
    metric_unit: str
    from_metric: Callable[[Column], Column]

    def apply(self, value: Column, unit: Column) -> Column:
        """Convert the value to the US unit; null if the source unit is unrecognized."""
        passthrough = when(unit == self.us_unit, value)
        return passthrough.when(unit == self.metric_unit, self.from_metric(value))


_TEMPERATURE = UnitConversion("°F", "°C", lambda celsius: celsius * 9 / 5 + 32)

# Measures not listed here are dimensionless ratios and need no conversion.
CONVERSIONS = {
    "temperature_2m": _TEMPERATURE,
    "soil_temperature_0cm": _TEMPERATURE,
    "wind_speed_10m": UnitConversion("mph", "km/h", lambda speed: speed / KM_PER_MILE),
    "precipitation": UnitConversion("inch", "mm", lambda depth: depth / MM_PER_INCH),
}
