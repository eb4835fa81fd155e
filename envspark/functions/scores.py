"""Column expressions for the planting and allergy scores and the eight flags."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when

from envspark.functions.expressions import clamp, null_if_any_missing, total
from envspark.schemas import SCORED_POLLENS


def pollen_mean() -> Column:
    """Average the six pollen columns, treating nulls as zero."""
    pollen_sum = total(coalesce(pollen, lit(0)) for pollen in SCORED_POLLENS)
    return pollen_sum / len(SCORED_POLLENS)


def pollen_mean_or_null() -> Column:
    """Return :func:`pollen_mean`, or null if all pollen columns are null."""
    return when(isnotnull(coalesce(*SCORED_POLLENS)), pollen_mean())


@dataclass(frozen=True)
class ScoreTerm:
    """A weighted score component: ``share * full_points``, or null if ``measure`` holds a null."""

    share: Column
    full_points: float
    measure: str | None = None

    def points(self) -> Column:
        """Return the term's points, or null if its measure is null."""
        points = self.share * self.full_points
        return null_if_any_missing([self.measure], points) if self.measure else points


def score(terms: Collection[ScoreTerm]) -> Column:
    """Sum the terms' points from left to right and clamp the result to [0, 100]."""
    # Null-checking the measures instead of the sum avoids duplicating expressions in the plan.
    # This keeps the generated code small enough for the JVM to compile.
    points = total(term.share * term.full_points for term in terms)
    return null_if_any_missing(
        [term.measure for term in terms if term.measure], clamp(points, 0, 100)
    )


@dataclass(frozen=True)
class ScoringRules:
    """Weights, thresholds and expressions for the scores and flags.

    Both scores range from 0 to 100 and are null if any input other than pollen is null.
    """

    # Planting readiness: each term's maximum points and the input range it scales over.
    soil_warmth_points: float = 40
    rain_points: float = 20
    wind_points: float = 20
    soil_moisture_points: float = 20
    cold_soil_f: float = 50
    warm_soil_f: float = 80
    strong_wind_mph: float = 20
    soaked_soil_share: float = 0.5

    # Allergy risk: each term's maximum points and the concentration at which it saturates.
    particle_points: float = 25
    ozone_points: float = 15
    pollen_points: float = 60
    full_pm2_5: float = 35
    full_ozone: float = 70
    full_pollen: float = 200

    # Flag thresholds: "above" is exclusive; "from" and "up to" are inclusive.
    high_wind_above: float = 15
    rain_expected_above: float = 50
    soil_too_wet_above: float = 0.35
    poor_air_above: float = 100
    high_pollen_above: float = 150
    heat_stress_from: float = 85
    respiratory_risk_from: float = 60
    best_readiness_from: float = 65
    best_allergy_up_to: float = 40

    def planting_terms(self) -> dict[str, ScoreTerm]:
        """Return the score terms for warm soil, low rain probability, low wind and dry soil."""
        soil_temp = clamp("soil_temperature_0cm", self.cold_soil_f, self.warm_soil_f)
        warmth = (soil_temp - self.cold_soil_f) / (self.warm_soil_f - self.cold_soil_f)
        no_rain_probability = 1 - col("precipitation_probability") / 100
        wind_factor = clamp(1 - col("wind_speed_10m") / self.strong_wind_mph, 0, 1)
        moisture = clamp("soil_moisture_0_to_1cm", 0, self.soaked_soil_share)
        dryness = 1 - moisture / self.soaked_soil_share
        return {
            "soil_warmth": ScoreTerm(
                warmth, self.soil_warmth_points, "soil_temperature_0cm"
            ),
            "rain": ScoreTerm(
                no_rain_probability, self.rain_points, "precipitation_probability"
            ),
            "wind": ScoreTerm(wind_factor, self.wind_points, "wind_speed_10m"),
            "soil_moisture": ScoreTerm(
                dryness, self.soil_moisture_points, "soil_moisture_0_to_1cm"
            ),
        }

    def allergy_terms(self) -> dict[str, ScoreTerm]:
        """Return the score terms for PM2.5, ozone and pollen."""
        pm2_5_ratio = clamp(col("pm2_5") / self.full_pm2_5, 0, 1)
        ozone_ratio = clamp(col("ozone") / self.full_ozone, 0, 1)
        pollen_ratio = clamp(pollen_mean() / self.full_pollen, 0, 1)
        return {
            "particles": ScoreTerm(pm2_5_ratio, self.particle_points, "pm2_5"),
            "ozone": ScoreTerm(ozone_ratio, self.ozone_points, "ozone"),
            "pollen": ScoreTerm(pollen_ratio, self.pollen_points),
        }

    def planting_readiness(self) -> Column:
        """Compute the hourly planting readiness score (higher is better)."""
        return score(self.planting_terms().values())

    def allergy_risk(self) -> Column:
        """Compute the hourly allergy risk score (higher is worse)."""
        return score(self.allergy_terms().values())

    def raises(self, flag: str) -> Column:
        """Return the boolean condition for a flag; null if an input is missing."""
        match flag:
            case "high_wind_flag":
                return col("wind_speed_10m") > self.high_wind_above
            case "rain_expected_flag":
                return col("precipitation_probability") > self.rain_expected_above
            case "soil_too_wet_flag":
                return col("soil_moisture_0_to_1cm") > self.soil_too_wet_above
            case "poor_air_quality_flag":
                return self.is_poor_air("us_aqi")
            case "high_pollen_flag":
                return pollen_mean() > self.high_pollen_above
            case "heat_stress_flag":
                return col("temperature_2m") >= self.heat_stress_from
            case "respiratory_risk_flag":
                return col("allergy_risk") >= self.respiratory_risk_from
            case "best_overall_day_flag":
                return is_best_hour(self.best_readiness_from, self.best_allergy_up_to)
        raise ValueError(f"no such flag: {flag}")

    def is_poor_air(self, aqi_col: str) -> Column:
        """Check whether an AQI column exceeds the poor air quality threshold."""
        return col(aqi_col) > self.poor_air_above


DEFAULT_RULES = ScoringRules()


def is_best_hour(min_readiness: Column | float, max_allergy: Column | float) -> Column:
    """Check whether an hour meets both score thresholds with no rain, wind or poor air flag set."""
    warning_flag = greatest(
        "rain_expected_flag", "high_wind_flag", "poor_air_quality_flag"
    )
    return (
        (col("planting_readiness") >= min_readiness)
        & (col("allergy_risk") <= max_allergy)
        & (warning_flag == 0)
    )
