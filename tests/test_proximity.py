"""Tests for spatial searches, checked against brute force, and for connected components."""

from math import asin, cos, dist, radians, sin
from random import Random

import numpy as np
import pytest
from envspark.functions.geo import EARTH_RADIUS_KM, arc_to_chord_km
from envspark.operators.components import connected_components
from envspark.operators.proximity import (
    find_nearest_within_radius,
    find_neighbourhoods,
    get_site_positions,
)
from envspark.schemas import INPUT_TABLES
from tests.builders import create_df, site_row
from tests.compare import collect_sorted

RADIUS_KM = 30


def _make_coordinates() -> dict[int, tuple[float, float]]:
    rng = Random(11)
    dense_cluster = [(rng.gauss(40, 0.01), rng.gauss(-80, 0.01)) for _ in range(60)]
    sparse_cluster = [(rng.gauss(40, 0.3), rng.gauss(-80, 0.3)) for _ in range(60)]
    duplicates = [(40.2, -80.1)] * 40
    antimeridian = [(10, 179.9), (10, -179.9), (10, 180)]
    pole = [(90, 0), (89.9, 170), (89.9, -10)]
    coordinates = [
        *dense_cluster,
        *sparse_cluster,
        *duplicates,
        *antimeridian,
        *pole,
        (-50, 20),
    ]
    rng.shuffle(coordinates)
    return dict(enumerate(coordinates))


COORDINATES = _make_coordinates()
SITES = [site_row(site_id, *coords) for site_id, coords in COORDINATES.items()]


def great_circle_km(site_a: int, site_b: int) -> float:
    points = []
    for site_id in (site_a, site_b):
        lat, lon = map(radians, COORDINATES[site_id])
        points.append((cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)))
    return 2 * EARTH_RADIUS_KM * asin(dist(*points) / 2)


@pytest.fixture
def positions(spark):
    return get_site_positions(create_df(spark, SITES, INPUT_TABLES["locations"]))


def test_neighbourhoods_cover_each_neighbour_once_without_listing_all_pairs(positions):
    site_groups_df, members_df = find_neighbourhoods(positions, positions, RADIUS_KM)
    pairs_df = site_groups_df.join(
        members_df.toDF("neighbour", "group_id"), "group_id"
    ).drop("group_id")
    expected = [
        (a, b)
        for a in COORDINATES
        for b in COORDINATES
        if great_circle_km(a, b) <= RADIUS_KM
    ]
    assert collect_sorted(pairs_df) == expected
    assert site_groups_df.count() < len(expected) / 3


def test_neighbourhoods_of_uniform_sites_use_far_fewer_rows_than_pairs(spark):
    rng = Random(3)
    sites = [
        site_row(n, rng.uniform(40, 40.9), rng.uniform(-80, -78.8)) for n in range(2000)
    ]
    positions_df = get_site_positions(
        create_df(spark, sites, INPUT_TABLES["locations"])
    )
    site_groups_df, members_df = find_neighbourhoods(
        positions_df, positions_df, RADIUS_KM
    )
    points = np.array(
        positions_df.select("position.x", "position.y", "position.z").collect()
    )
    pair_count = (
        np.linalg.norm(points[:, None] - points, axis=2) <= arc_to_chord_km(RADIUS_KM)
    ).sum()
    assert site_groups_df.join(members_df, "group_id").count() == pair_count
    assert site_groups_df.count() + members_df.count() < pair_count / 3


def test_nearest_site_matches_brute_force(positions):
    expected = []
    for query_id in range(60):
        distance_km, nearest_id = min(
            (round(great_circle_km(query_id, n), 6), n)
            for n in range(60, len(COORDINATES))
        )
        if distance_km <= RADIUS_KM:
            expected.append((query_id, nearest_id))

    query_df = positions.filter("location_id < 60")
    candidates_df = positions.filter("location_id >= 60")
    nearest_df = find_nearest_within_radius(query_df, candidates_df, [], RADIUS_KM)
    assert collect_sorted(nearest_df, "location_id", "nearest_id") == expected


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((300, leaf) for leaf in range(200, 300)),
        *[(401, 402), (402, 400), (400, 401), (400, 401), (500, 500)],
    ]
    components = {0: range(1, 200), 200: range(201, 301), 400: range(401, 403)}
    expected = [(node, root) for root, nodes in components.items() for node in nodes]
    assert (
        collect_sorted(connected_components(create_df(spark, edges, "a int, b int")))
        == expected
    )
