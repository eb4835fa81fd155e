"""Positions and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def to_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Build a struct of ``lat``/``lon`` in radians and Earth-centred Cartesian coordinates in km.

    A grid over :data:`AXES` has no discontinuity at the antimeridian or distortion at the poles.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    return struct(
        lat.alias("lat"),
        lon.alias("lon"),
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat)).alias("z"),
    )


def haversine_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    lat_term = sin((b["lat"] - a["lat"]) / 2) ** 2
    lon_term = sin((b["lon"] - a["lon"]) / 2) ** 2
    haversine = lat_term + cos(a["lat"]) * cos(b["lat"]) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1))))


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
