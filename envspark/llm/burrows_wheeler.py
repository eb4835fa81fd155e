"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Shards are treated as cyclic strings, so they need no sentinel and may contain any bytes. The merge
follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014): each pass
stably sorts the rows of the current interleave by their preceding symbol, producing an interleave
that is sorted to a greater depth. Their passes step back one byte. This implementation uses prefix
doubling: the blocks from one pass rank longer substrings, so the next pass can step back by a
whole substring.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from envspark.llm.arrays import counts_to_offsets, run_start_mask


class _DoublingState(NamedTuple):
    """Per-row state for one prefix-doubling level.

    ``name`` is the rank of the suffix's first ``size`` bytes, and ``back`` is the row whose suffix
    starts ``size`` bytes earlier.
    """

    size: int
    name: np.ndarray
    back: np.ndarray


class MergedIndex(NamedTuple):
    """Mapping from merged position to row, with rows numbered globally across all BWTs."""

    interleave: np.ndarray
    depth: int
    strides: list[_DoublingState]

    def common_prefixes(self, rows: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each row's suffix and the previous one.

        Lengths are in bytes and capped at ``depth``.
        """
        lcp = np.zeros(len(rows), np.int64)
        left, right = rows[:-1], rows[1:]
        forward = np.empty_like(self.interleave)
        row_ids = np.arange(len(self.interleave))
        for prefix_len, rank, lf_map in reversed(self.strides):
            forward[lf_map] = row_ids
            matches = rank.take(left) == rank.take(right)
            lcp[1:] += matches * prefix_len
            left, right = (
                np.where(matches, forward.take(row), row) for row in (left, right)
            )
        return np.minimum(lcp, self.depth)


def transform(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard, which must be smaller than 2 MB.

    Each pass packs as many ranks as fit into one sort key, multiplying the sorted depth.
    """
    positions = np.arange(len(shard))
    position_bits = len(shard).bit_length()
    rank = shard.astype(np.int64)
    rank_bits = 8
    depth = 1
    while True:
        key, cyclic_ranks = rank.copy(), np.tile(rank, 2)
        ranks_per_key = (63 - position_bits) // rank_bits
        for i in range(1, ranks_per_key):
            key <<= rank_bits
            key |= cyclic_ranks[i * depth % len(shard) :][: len(shard)]
        key = np.sort(key << position_bits | positions)
        suffix_array = key & (1 << position_bits) - 1
        depth = depth * ranks_per_key
        sorted_ranks = np.cumsum(run_start_mask(key >> position_bits))
        if sorted_ranks[-1] == len(shard) or depth >= len(shard):
            return shard[suffix_array - 1], suffix_array
        rank[suffix_array], rank_bits = sorted_ranks, int(sorted_ranks[-1]).bit_length()


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedIndex:
    """Merge the shards' rows, sorting them by at least the first ``depth`` bytes of each suffix.

    Only the BWTs are read; suffixes are never compared directly.
    """
    symbols = np.concatenate(bwts)
    lf_map = _last_to_first(bwts)
    dtype = np.min_scalar_type(len(symbols))
    first_bytes = np.empty_like(symbols)
    first_bytes[lf_map] = symbols

    interleave = lf_map[np.argsort(symbols, kind="stable")]
    blocks = first_bytes[interleave]
    levels = [_DoublingState(1, first_bytes, lf_map)]
    while True:
        prefix_len, rank, lf_map = levels[-1]
        prev_rows = lf_map.take(interleave)
        prev_ranks = rank.take(prev_rows)
        order = np.argsort(prev_ranks, kind="stable")
        interleave = prev_rows.take(order)
        if 2 * prefix_len > depth:
            return MergedIndex(interleave, depth, levels)
        blocks = np.cumsum(
            run_start_mask(prev_ranks.take(order), blocks.take(order)), dtype=dtype
        )
        rank = np.empty_like(blocks)
        rank[interleave] = blocks
        levels.append(_DoublingState(2 * prefix_len, rank, lf_map.take(lf_map)))


def _last_to_first(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Build the LF mapping from each row to the row in its shard that starts one byte earlier."""
    offsets = counts_to_offsets([len(symbols) for symbols in bwts])
    lf_map = np.empty(offsets[-1], np.int64)
    for symbols, offset in zip(bwts, offsets[:-1], strict=True):
        lf_map[offset + np.argsort(symbols, kind="stable")] = offset + np.arange(
            len(symbols)
        )
    return lf_map
