"""Plan sequence packing using only the histogram of piece lengths.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021): generate
candidate patterns of a few lengths each, fit their repeat counts by non-negative least squares,
round, and pack the residual. The problem size depends only on the sequence length, not on the
number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_FIT_STEPS = 300


class PackingPattern(NamedTuple):
    """A packing layout shared by ``repeats`` sequences.

    ``parts`` holds (length, multiplicity) pairs, and ``room`` is the unused capacity per sequence.
    """

    parts: tuple[tuple[int, int], ...]
    repeats: int
    room: int


def plan_packing(
    counts: np.ndarray, max_depth: int = 8, patterns_per_length: int = 8
) -> list[PackingPattern]:
    """Return patterns that pack exactly ``counts[n]`` pieces of each length ``n``.

    The sequence capacity is ``len(counts) - 1`` tokens. Up to ``patterns_per_length`` candidates
    are generated for each length, with at most ``max_depth`` pieces each. Residual pieces are
    packed without a depth limit.
    """
    if not counts.any():
        return []
    candidates = generate_candidate_patterns(counts, max_depth, patterns_per_length)
    fitted, residual = round_repeats(
        candidates, fit_repeats(candidates, counts), counts
    )
    return fitted + pack_residual(residual)


def generate_candidate_patterns(
    counts: np.ndarray, max_depth: int, patterns_per_length: int
) -> np.ndarray:
    """Generate zero-padded rows of up to ``max_depth`` lengths that cannot fit another piece.

    Enumerating all such patterns is infeasible. Each length seeds one pattern filled greedily with
    the longest pieces that fit, and others filled with lengths sampled from the histogram, falling
    back to the greedy choice when a sample doesn't fit.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    longest_fit = np.maximum.accumulate(
        np.where(counts > 0, np.arange(capacity + 1), 0)
    )
    rng = np.random.default_rng(0)
    columns = [np.repeat(lengths, patterns_per_length)]
    is_randomized = np.arange(len(columns[0])) % patterns_per_length > 0
    free_space = capacity - columns[0]
    for position in range(1, max_depth):
        sampled_lengths = rng.choice(
            capacity + 1, len(free_space), p=counts / counts.sum()
        )
        use_sample = (
            is_randomized & (sampled_lengths <= free_space) & (position < max_depth - 1)
        )
        columns.append(np.where(use_sample, sampled_lengths, longest_fit[free_space]))
        free_space = free_space - columns[-1]
    maximal_patterns = np.column_stack(columns)[longest_fit[free_space] == 0]
    return np.unique(np.sort(maximal_patterns)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Each length's squared error is divided by its count, and padding is penalized. The solver is
    accelerated projected gradient descent, which only needs the patterns in sparse form.
    """
    weights = np.where(counts > 0, 1 / np.maximum(counts, 1), 0)
    padding_ratio = 1 - patterns.sum(axis=1) / (len(counts) - 1)
    pattern_indices = np.nonzero(patterns)[0]
    lengths = patterns[patterns > 0]

    def compute_gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        error = np.bincount(lengths, repeats[pattern_indices], len(counts)) - target
        return np.bincount(pattern_indices, (weights * error)[lengths], len(patterns))

    # The curvature along any positive direction bounds the stable step size for each pattern.
    scale = 1 / weights[patterns].sum(axis=1)
    step_size = scale / compute_gradient(scale, 0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_FIT_STEPS):
        updated = np.maximum(
            lookahead
            - step_size * (compute_gradient(lookahead, counts) + padding_ratio),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round repeat counts, capped by the available pieces, and return the patterns and residual."""
    residual, plan = counts.tolist(), []
    rounded = np.rint(repeats).astype(np.int64)
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        lengths = [length for length in patterns[row].tolist() if length]
        parts = tuple(Counter(lengths).items())
        if feasible_repeats := min(
            int(rounded[row]),
            *(residual[length] // multiplicity for length, multiplicity in parts),
        ):
            plan.append(
                PackingPattern(parts, feasible_repeats, len(counts) - 1 - sum(lengths))
            )
            for length in lengths:
                residual[length] -= feasible_repeats
    return plan, np.array(residual)


def pack_residual(counts: np.ndarray) -> list[PackingPattern]:
    """Pack residual pieces with best-fit decreasing, filling identical sequences in bulk."""
    by_free_space = attrgetter("room")
    patterns = [PackingPattern((), int(counts.sum()), len(counts) - 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            parts, repeats, free_space = patterns.pop(
                bisect_left(patterns, length, key=by_free_space)
            )
            multiplicity = min(free_space // length, remaining)
            num_sequences = min(repeats, remaining // multiplicity)
            remaining -= num_sequences * multiplicity
            extended = PackingPattern(
                (*parts, (length, multiplicity)),
                num_sequences,
                free_space - length * multiplicity,
            )
            insort(patterns, extended, key=by_free_space)
            if num_sequences < repeats:
                insort(
                    patterns,
                    PackingPattern(parts, repeats - num_sequences, free_space),
                    key=by_free_space,
                )
    return [pattern for pattern in patterns if pattern.parts]
