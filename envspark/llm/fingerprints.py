"""Locality-sensitive text fingerprints based on bucket-count quartiles.

Byte triplets from a sliding window are hashed into buckets, and the digest encodes the quartile of
each bucket's count, so small edits yield similar digests. The method is from Oliver, Cheng and
Chen, "TLSH - A Locality Sensitive Hash" (2013), but with custom hash functions and layout.

A digest is a hex string containing a checksum byte, the log-scaled length, the ratios of the first
and second quartiles to the third, and two bits per bucket.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, conv, least, lit, shiftright, substring

from envspark.functions.expressions import total
from envspark.llm.arrays import mix64
from envspark.llm.batches import flatten_bytes, make_text_udf, text_or_empty

NUM_BUCKETS = 256
WINDOW_SIZE = 5

# Window positions of each triplet: the last byte plus two of the others.
TRIPLETS = tuple(
    (*others, WINDOW_SIZE - 1) for others in combinations(range(WINDOW_SIZE - 1), 2)
)

# One odd multiplier per triplet pattern; the top byte of the product is the bucket index.
MULTIPLIERS = mix64(np.arange(1, len(TRIPLETS) + 1, dtype=np.uint64)) | 1

_HEADER_BYTES = 4
_LENGTH_STEPS_PER_DOUBLING = 4
_CHUNK_SIZE = 1 << 15

# Maximum contribution of each field to the distance between two digests.
_CHECKSUM_POINTS = 1
_LENGTH_POINTS = 96
_SHAPE_POINTS = 16
_OPPOSITE_POINTS = 6
MAX_DIFFERENCE = (
    _CHECKSUM_POINTS
    + _LENGTH_POINTS
    + 2 * _SHAPE_POINTS
    + _OPPOSITE_POINTS * NUM_BUCKETS
)


def fingerprint(text: Column | str) -> Column:
    """Compute a 136-character digest of the full text.

    Null is treated as empty. For text shorter than the window, only checksum and length are set.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        counts = bucket_counts(data, offsets)
        quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
        levels = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
        fields = [
            [
                zlib.crc32(text_bytes) & 0xFF
                for text_bytes in np.split(data, offsets[1:-1])
            ],
            np.log2(np.diff(offsets) + 1) * _LENGTH_STEPS_PER_DOUBLING,
            255 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
            levels.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
        return pa.array(
            [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)]
        )

    return make_text_udf(compute_digests, "string", 1 << 18)(text_or_empty(text))


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the digest distance, from 0 to ``MAX_DIFFERENCE``, or null if either digest is null.

    Each bucket adds the difference between its quartile levels, doubled for lowest versus highest.
    """

    def parse_field(start: int, size: int) -> list[Column]:
        hex_fields = (
            substring(digest, 2 * start + 1, 2 * size) for digest in (left, right)
        )
        return [conv(field, 16, 10).cast("long") for field in hex_fields]

    header_bytes = (parse_field(start, 1) for start in range(_HEADER_BYTES))
    checksum_diff, length_diff, *ratio_diffs = (F.abs(a - b) for a, b in header_bytes)
    header_distances = [
        least(checksum_diff, lit(_CHECKSUM_POINTS)),
        least(length_diff * 12, lit(_LENGTH_POINTS)),
        *(least(shiftright(diff, 2), lit(_SHAPE_POINTS)) for diff in ratio_diffs),
    ]
    starts = range(_HEADER_BYTES, _HEADER_BYTES + NUM_BUCKETS // 4, 7)
    return total(
        [
            *header_distances,
            *(_level_distance(*parse_field(start, 7)) for start in starts),
        ]
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return a similarity from 0 (maximum distance) to 1 (equal). Unrelated texts get about 0.8."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the sliding-window triplets per bucket for each text delimited by ``offsets``."""
    counts = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.int64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    for start in range(0, len(data), _CHUNK_SIZE):
        chunk = windows[start : start + _CHUNK_SIZE].copy()
        low, high = offsets.searchsorted([start, start + len(chunk) - 1], "right")
        bounds = offsets[low - 1 : high + 1] - start
        text_idx = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.clip(bounds, 0, len(chunk)))
        )
        in_bounds = np.arange(len(chunk)) + WINDOW_SIZE <= bounds[text_idx + 1]
        chunk = chunk[in_bounds]
        base = text_idx[in_bounds] * NUM_BUCKETS
        chunk_counts = counts[low - 1 : high]
        for positions, multiplier in zip(TRIPLETS, MULTIPLIERS, strict=True):
            triplets = chunk & sum(0xFF << 8 * position for position in positions)
            buckets = (triplets * multiplier >> 56).view(np.int64)
            chunk_counts += np.bincount(
                base + buckets, minlength=chunk_counts.size
            ).reshape(chunk_counts.shape)
    return counts


def _level_distance(left: Column, right: Column) -> Column:
    """Sum the distances between the two-bit quartile levels packed into two integers."""
    low_bit_mask = lit(0x55555555555555)
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(low_bit_mask)
    high = shiftright(diff_bits, 1).bitwiseAND(low_bit_mask)
    # Both bits differ between levels 0 and 3, but also between the adjacent levels 1 and 2.
    both_differ = low.bitwiseAND(high)
    adjacent = both_differ.bitwiseAND(left.bitwiseXOR(shiftright(left, 1)))
    return (
        bit_count(low)
        + 2 * bit_count(high)
        + (_OPPOSITE_POINTS - 3) * bit_count(both_differ)
        - (_OPPOSITE_POINTS - 1) * bit_count(adjacent)
    )
