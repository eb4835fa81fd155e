"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-spread hash of each unsigned 64-bit value."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def random_uint64(seeds: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The ``number``-th random 64-bit value of each seed's stream, counted from 0."""
    return mix64(seeds + (number.astype(np.uint64) + 1) * SPLITMIX_GAMMA)


def to_unit_interval(bits: np.ndarray) -> np.ndarray:
    """Random 64-bit values as numbers from 0 up to 1."""
    return (bits >> 11).view(np.int64) * 2.0**-53


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive lists of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of consecutive lists of these lengths: its list, and its place in that."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - counts_to_offsets(counts)[owner]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs in some key from the row before it."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows with equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most ``limit``; a larger item stands alone."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def label_components(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node from 0, the lowest node that it reaches over the edges from ``a`` to ``b``."""
    root = np.arange(nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root = further
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root
