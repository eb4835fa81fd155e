"""Spherical-cap filters built from random product codes.

A filter is a direction that matches the unit vectors whose inner product with it meets a
threshold. Similar vectors match many of the same filters. In a product code, a direction consists
of one short codeword per block of coordinates, so the few matching directions can be found among
millions without an exhaustive search. See Becker, Ducas, Gama and Laarhoven, "New directions in
nearest neighbor searching with applications to lattice sieving" (2016).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from envspark.llm.arrays import counts_to_offsets, ragged_indices

# Lower-dimensional vectors are embedded in this many dimensions, or the caps would be too narrow.
_MIN_DIMENSIONS = 64

# Directions per input vector in each code, so that unrelated vectors rarely collide.
_DIRECTIONS_PER_VECTOR = 24
_MAX_CODEWORDS = 512

_TRIAL_PAIRS = 1024
_TARGET_TRIAL_COLLISIONS = 1000
_MAX_TRIALS = 64


@dataclass(frozen=True)
class CapFilters:
    """A set of ``codes`` independent product codes with ``words ** blocks`` directions each.

    On average, a vector matches ``passes`` filters per code. Increasing ``codes`` or ``passes``
    improves recall; increasing ``words`` or ``blocks`` reduces false-positive candidate pairs.
    """

    codes: int = 32
    blocks: int = 3
    words: int = 128
    passes: float = 3.0
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float
    ) -> CapFilters:
        """Size the filters for ``num_vectors`` and a target ``miss_rate`` at ``min_cosine``.

        Each code applies a random rotation, so a pair's collision probability depends on its angle
        and not on the data distribution. It is estimated from random pairs at the minimum
        dimensionality, where it is lowest. Raises ``ValueError`` if pairs almost never collide.
        """
        if not (-1 <= min_cosine <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "min_cosine must be from -1 to 1, and miss between 0 and 1"
            )
        num_directions = max(
            _DIRECTIONS_PER_VECTOR * num_vectors, cls.words**cls.blocks
        )
        blocks = math.ceil(math.log(num_directions, _MAX_CODEWORDS))
        single_code = cls(
            codes=1, blocks=blocks, words=round(num_directions ** (1 / blocks))
        )
        collisions = 0
        for trials in range(1, _MAX_TRIALS + 1):
            collisions += _count_collisions(
                replace(single_code, seed=trials), min_cosine
            )
            if collisions >= _TARGET_TRIAL_COLLISIONS:
                break
        # Subtract two standard errors so that the estimate errs on the side of more codes.
        collision_prob = (collisions - 2 * math.sqrt(collisions)) / (
            trials * _TRIAL_PAIRS
        )
        if collision_prob <= 0:
            raise ValueError(
                f"cap filters can't find pairs at a cosine of {min_cosine}"
            )
        return replace(
            single_code,
            codes=math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all filter matches for the unit vectors."""
        threshold = self.height(vectors.shape[1])
        row_indices, filter_ids = [], []
        for code_idx in range(self.codes):
            rows, directions = _list_decode(
                self.block_scores(vectors, code_idx), threshold
            )
            row_indices.append(rows)
            filter_ids.append(directions * self.codes + code_idx)
        return np.concatenate(row_indices), np.concatenate(filter_ids)

    def block_scores(self, vectors: np.ndarray, code_idx: int) -> np.ndarray:
        """Return the partial inner products, indexed by block, vector and codeword."""
        rotation, codewords = _generate_random_codes(self, vectors.shape[1])[code_idx]
        rotated = (vectors @ rotation).reshape(len(vectors), self.blocks, -1)
        return rotated.transpose(1, 0, 2) @ codewords

    def height(self, dimensions: int) -> float:
        """Return the inner-product threshold that gives ``passes`` expected matches per code."""
        thresholds = np.linspace(1, -1, 20_001)
        area = np.cumsum((1 - thresholds**2) ** ((self.width(dimensions) - 3) / 2))
        return float(
            np.interp(
                self.passes / self.words**self.blocks, area / area[-1], thresholds
            )
        )

    def width(self, dimensions: int) -> int:
        """Return the dimensionality after embedding, rounded up to a multiple of ``blocks``."""
        return -(-max(dimensions, _MIN_DIMENSIONS) // self.blocks) * self.blocks


def _count_collisions(filters: CapFilters, cosine: float) -> int:
    """Sample random pairs with the given cosine similarity and count those that share a filter."""
    rng = np.random.default_rng([filters.seed, 1])
    planes = np.linalg.qr(rng.standard_normal((_TRIAL_PAIRS, _MIN_DIMENSIONS, 2)))[0]
    sides = (planes @ [1, 0], planes @ [cosine, math.sqrt(1 - cosine**2)])
    left_matches, right_matches = (
        set(zip(*filters.decode(side), strict=True)) for side in sides
    )
    return len({pair_idx for pair_idx, _ in left_matches & right_matches})


@lru_cache(maxsize=2)
def _generate_random_codes(
    filters: CapFilters, dimensions: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate a random angle-preserving embedding and per-block codewords for each code."""
    rng = np.random.default_rng(filters.seed)
    width = filters.width(dimensions)
    codes = []
    for _ in range(filters.codes):
        rotation = np.linalg.qr(rng.standard_normal((width, dimensions)))[0].T
        codewords = rng.standard_normal(
            (filters.blocks, width // filters.blocks, filters.words)
        )
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * np.sqrt(
            filters.blocks
        )
        codes.append((rotation, codewords))
    return codes


def _list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose total score meets ``threshold``.

    A prefix is pruned if even the best codewords of the remaining blocks cannot reach the
    threshold, so the cost scales with the number of results.
    """
    _, num_vectors, num_codewords = scores.shape
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - threshold
    rows = np.flatnonzero(slack >= 0)
    directions = np.zeros(len(rows), np.int64)
    remaining_slack = slack[rows]
    for block_scores, block_max in zip(scores, max_scores, strict=True):
        candidate_rows, codeword_ids = np.nonzero(
            block_scores >= (block_max - slack)[:, None]
        )
        candidate_counts = np.bincount(candidate_rows, minlength=num_vectors)
        prefix_idx, candidate_idx = ragged_indices(candidate_counts[rows])
        rows = rows[prefix_idx]
        codeword_ids = codeword_ids[
            counts_to_offsets(candidate_counts)[rows] + candidate_idx
        ]
        remaining_slack = remaining_slack[prefix_idx] - (
            block_max[rows] - block_scores[rows, codeword_ids]
        )
        feasible = remaining_slack >= 0
        rows = rows[feasible]
        remaining_slack = remaining_slack[feasible]
        directions = (directions[prefix_idx] * num_codewords + codeword_ids)[feasible]
    return rows, directions
