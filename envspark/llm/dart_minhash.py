"""Weighted MinHash signatures using the DartMinHash algorithm.

Each element maps to a strip of the plane, as wide as its weight and unbounded along the *rank*
axis. Hashing generates pseudorandom points (*darts*) in the strip, one per unit area on average
and identical across sets. Each dart is also hashed to one signature coordinate, which keeps the
minimum-rank dart. The probability that two sets agree in a coordinate then equals their weighted
Jaccard similarity.

The cost is proportional to a set's total weight plus k log k for k coordinates, whereas standard
MinHash costs their product. See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

from __future__ import annotations

import math

import numpy as np

from envspark.llm.arrays import to_unit_interval, random_uint64, mix64, ragged_indices
from envspark.llm.shingles import WeightedSets

_NO_DART = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
_SQUARES_PER_BATCH = 1 << 15

# CDF of the Poisson(1) number of darts in a unit square.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute one row of 64-bit hashes per set. Each set's weights should sum to at least 1."""
    _, set_ids, regions, widths = sets.units()
    min_ranks = np.full((sets.count, num_hashes), _NO_DART, np.uint64)
    # Double the rank range until each set has a dart in every coordinate.
    low, high = 0, 1
    while len(regions):
        rank_floors = np.arange(low, high, dtype=np.uint64)
        batch_size = max(_SQUARES_PER_BATCH // len(rank_floors), 1)
        for start in range(0, len(regions), batch_size):
            batch = slice(start, start + batch_size)
            _update_min_ranks(
                min_ranks, set_ids[batch], regions[batch], widths[batch], rank_floors
            )
        incomplete = (min_ranks == _NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        regions = regions[incomplete]
        widths = widths[incomplete]
        low, high = high, 2 * high
    return mix64(min_ranks)


def _update_min_ranks(
    min_ranks: np.ndarray,
    set_ids: np.ndarray,
    regions: np.ndarray,
    widths: np.ndarray,
    rank_floors: np.ndarray,
) -> None:
    """Generate darts for each (region, rank floor) square and update ``min_ranks`` in place."""
    square_hashes = random_uint64(regions[:, None], rank_floors).ravel()
    square_idx, dart_idx = ragged_indices(
        _POISSON_CDF.searchsorted(to_unit_interval(square_hashes), "right")
    )
    region_idx, floor_idx = np.divmod(square_idx, len(rank_floors))
    darts = random_uint64(square_hashes[square_idx], dart_idx)
    ranks = rank_floors[floor_idx] << _FRACTION_BITS | darts >> 64 - _FRACTION_BITS
    if (widths < 1).any():
        ranks[to_unit_interval(mix64(darts)) >= widths[region_idx]] = _NO_DART
    coordinates = (darts % min_ranks.shape[1]).view(np.int64)
    np.minimum.at(
        min_ranks.ravel(), set_ids[region_idx] * min_ranks.shape[1] + coordinates, ranks
    )
