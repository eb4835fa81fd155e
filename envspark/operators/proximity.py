"""Exact radius searches that avoid a pairwise join of nearby sites.

Sites are indexed in a 3-D grid, and each query site is joined to the cells around it. A cell is
either resolved as a whole from its bounding box, or subdivided and checked again at the next
level. A cell whose sites are all co-located is always resolved.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
)

from envspark.functions.expressions import (
    all_of,
    built_once,
    round_for_comparison,
    total,
)
from envspark.functions.geo import (
    AXES,
    arc_to_chord_km,
    haversine_km,
    has_valid_coordinates,
    to_position,
)
from envspark.workspace import (
    AppendableScratchTable,
    observe_metrics,
    write_scratch_table,
)

# Number of subdivisions per axis at each grid level.
_CUTS = 4
# Positions closer than this are treated as co-located. Roughly their floating-point error.
_SAME_LOCATION_KM = 1e-11
# Tolerance on every bound, larger than both rounding error and a tie at six decimal places.
_TOLERANCE_KM = 1e-5


class Neighbourhoods(NamedTuple):
    """Neighbour relationships, represented as groups of sites instead of pairs.

    Both DataFrames have ``location_id`` and ``group_id``. ``reaches`` maps each query site to
    disjoint groups, whose ``members`` are exactly the sites within the radius, including itself.
    """

    reaches: DataFrame
    members: DataFrame


def get_site_positions(locations: DataFrame) -> DataFrame:
    """Return ``location_id`` and ``position`` for sites with valid coordinates."""
    valid_locations = locations.filter(has_valid_coordinates())
    return valid_locations.select(
        "location_id", to_position("latitude", "longitude").alias("position")
    )


def find_neighbourhoods(
    query_sites: DataFrame, sites: DataFrame, radius_km: float
) -> Neighbourhoods:
    """Find the sites within ``radius_km`` of each query site.

    Both inputs come from :func:`get_site_positions`. Each cell fully inside the radius forms one
    group. Only boundary cells are subdivided, so the number of groups per query site grows roughly
    with the square root of its neighbour count.
    """
    is_enclosed = col("farthest") < arc_to_chord_km(radius_km) - _TOLERANCE_KM
    matches, depths = _traverse_grid(
        query_sites,
        sites,
        [],
        radius_km,
        lambda candidates: candidates.withColumn("settled", is_enclosed),
    )
    reaches = matches.select("seeker_id", "cell").toDF("location_id", "group_id")
    cell_ids = array(*(_grid_cell_id(radius_km, depth) for depth in depths))
    members = sites.select("location_id", explode(cell_ids).alias("group_id"))
    matched_members = members.join(
        reaches.select("group_id").distinct(), "group_id", "left_semi"
    )
    return Neighbourhoods(
        reaches, write_scratch_table(matched_members.select(*members.columns))
    )


def find_nearest_within_radius(
    query_sites: DataFrame, sites: DataFrame, join_keys: list[str], radius_km: float
) -> DataFrame:
    """Find each query site's nearest site within the radius that matches on ``join_keys``.

    Both inputs have ``location_id``, ``position`` and the join keys. The result has the query
    site's ``location_id``, the join keys, ``nearest_id`` and ``distance_km``, and omits unmatched
    query sites. Distances are compared at six decimal places, with ties broken by the smaller id.
    """

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        """Drop cells whose closest point is farther away than a known site in another cell."""
        upper_bound = (
            F.min("to_first").over(Window.partitionBy("seeker_id", *join_keys))
            + _TOLERANCE_KM
        )
        bounded = candidates.withColumns({"bound": upper_bound, "settled": lit(False)})
        return bounded.filter(col("closest") <= col("bound"))

    matches, _ = _traverse_grid(
        query_sites, sites, join_keys, radius_km, prune_candidates
    )
    nearest_id = col("first_id").alias("nearest_id")
    sort_key = struct(round_for_comparison("distance_km"), nearest_id, "distance_km")
    return (
        matches.groupBy(col("seeker_id").alias("location_id"), *join_keys)
        .agg(F.min(sort_key).alias("best"))
        .select("location_id", *join_keys, "best.nearest_id", "best.distance_km")
    )


def _traverse_grid(
    query_sites: DataFrame,
    sites: DataFrame,
    join_keys: list[str],
    radius_km: float,
    evaluate_candidates: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, range]:
    """Return the resolved (query site, cell) pairs within the radius and the depths traversed.

    ``evaluate_candidates`` may drop pairs, and sets ``settled`` on those that need no further
    subdivision. Each result row has the ``cell``, its smallest site id as ``first_id``, and that
    site's ``distance_km``.
    """
    query_columns = [*join_keys, "seeker_id", "origin"]
    origins = query_sites.select(*join_keys, "location_id", "position").toDF(
        *query_columns
    )
    frontier = _explode_nearby_cells(origins, radius_km)
    is_in_range = col("closest") <= _search_radius_km(radius_km)
    scratch_table = AppendableScratchTable(sites.sparkSession)
    active_sites = sites
    for depth in count(1):
        candidates = frontier.join(
            _build_grid_cells(active_sites, join_keys, radius_km, depth),
            [*join_keys, "parent"],
        )
        candidates = evaluate_candidates(
            candidates.withColumns(_cell_distances()).filter(is_in_range)
        ).select(
            *query_columns,
            "cell",
            "first_id",
            haversine_km(col("origin"), col("first")).alias("distance_km"),
            (col("settled") | col("is_one_place")).alias("settled"),
        )
        observed, metrics = observe_metrics(
            candidates, unsettled=count_if(~col("settled"))
        )
        materialized = scratch_table.add(observed)
        if not metrics.get["unsettled"]:
            break
        frontier = materialized.filter(~col("settled")).select(
            *query_columns, col("cell").alias("parent")
        )
        cells_to_split = frontier.select(*join_keys, "parent").distinct()
        active_sites = sites.withColumn("parent", _grid_cell_id(radius_km, depth)).join(
            cells_to_split, [*join_keys, "parent"]
        )
    matches = scratch_table.read().filter(
        col("settled") & (col("distance_km") <= radius_km)
    )
    return matches, range(1, depth + 1)


def _build_grid_cells(
    sites: DataFrame, keys: list[str], radius_km: float, depth: int
) -> DataFrame:
    """Return the non-empty cells at ``depth`` with their parent, bounding box and lowest-id site."""
    mins, maxes = (
        {axis: agg_func(f"position.{axis}") for axis in AXES}
        for agg_func in (F.min, F.max)
    )
    fields = ("lat", "lon", *AXES)
    first_position = (
        min_by(f"position.{field}", "location_id").alias(field) for field in fields
    )
    return sites.groupBy(
        *keys,
        _grid_cell_id(radius_km, depth - 1).alias("parent"),
        _grid_cell_id(radius_km, depth).alias("cell"),
    ).agg(
        *(mins[axis].alias(f"min_{axis}") for axis in AXES),
        *(maxes[axis].alias(f"max_{axis}") for axis in AXES),
        all_of(maxes[axis] - mins[axis] < _SAME_LOCATION_KM for axis in AXES).alias(
            "is_one_place"
        ),
        F.min("location_id").alias("first_id"),
        struct(*first_position).alias("first"),
    )


def _search_radius_km(radius_km: float) -> float:
    return arc_to_chord_km(radius_km) + _TOLERANCE_KM


def _explode_nearby_cells(query_sites: DataFrame, radius_km: float) -> DataFrame:
    """Explode each query site into one row per top-level ``parent`` cell in range (at most 8)."""
    exploded = query_sites
    search_radius = _search_radius_km(radius_km)
    for axis in AXES:
        origin = col(f"origin.{axis}")
        min_index, max_index = (
            floor((origin + offset) / (2 * search_radius))
            for offset in (-search_radius, search_radius)
        )
        exploded = exploded.withColumn(axis, explode(sequence(min_index, max_index)))
    return exploded.select(
        *query_sites.columns, concat_ws(" ", lit(0), *AXES).alias("parent")
    )


@built_once
def _grid_cell_id(radius_km: float, depth: int) -> Column:
    cell_width = 2 * _search_radius_km(radius_km) / _CUTS**depth
    indices = (floor(col(f"position.{axis}") / cell_width) for axis in AXES)
    return concat_ws(" ", lit(depth), *indices)


@built_once
def _cell_distances() -> dict[str, Column]:
    """Build Euclidean distances from ``origin`` to a cell.

    These are measured to its bounding box's closest and farthest points and to its lowest-id site.
    """
    deltas: dict[str, list[Column]] = {"closest": [], "farthest": [], "to_first": []}
    for axis in AXES:
        origin = col(f"origin.{axis}")
        above_min = origin - col(f"min_{axis}")
        below_max = col(f"max_{axis}") - origin
        deltas["closest"].append(least(above_min, below_max, lit(0)))
        deltas["farthest"].append(greatest(above_min, below_max))
        deltas["to_first"].append(origin - col(f"first.{axis}"))
    return {
        name: sqrt(total(delta**2 for delta in axis_deltas))
        for name, axis_deltas in deltas.items()
    }
