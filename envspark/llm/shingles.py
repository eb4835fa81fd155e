"""Represent texts as weighted sets of hashed word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from envspark.llm.arrays import (
    SPLITMIX_GAMMA,
    random_uint64,
    mix64,
    counts_to_offsets,
    ragged_indices,
    find_runs,
)
from envspark.llm.batches import byte_lengths, to_python_list

_COLUMNS_PER_BATCH = 4096


class WeightedSets(NamedTuple):
    """``count`` sets as parallel arrays of set index (``owner``, ascending), element and weight."""

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def units(self) -> WeightedSets:
        """Split each element into indexed sub-elements with a weight of at most 1."""
        entry, unit = ragged_indices(np.ceil(self.weight).astype(np.int64))
        weight = np.minimum(self.weight[entry] - unit, 1)
        return WeightedSets(
            self.count,
            self.owner[entry],
            random_uint64(self.element[entry], unit),
            weight,
        )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, weighted: bool
) -> WeightedSets:
    """Build each text's set of lowercase word n-grams, weighted by count if ``weighted``, else 1.

    Words are split on whitespace. Punctuation and symbols are dropped unless a text contains
    nothing else. A text with fewer than ``shingle_size`` words, even none, yields one shingle.
    """
    word_hashes, offsets = _hash_words(texts)
    padding = np.maximum(shingle_size - np.diff(offsets), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    rolling_hashes = word_hashes
    for shift in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * SPLITMIX_GAMMA + word_hashes[shift:]

    num_shingles = np.diff(offsets) + padding - shingle_size + 1
    text_idx = np.repeat(np.arange(len(texts)), num_shingles)
    shingles = mix64(
        rolling_hashes[np.arange(len(text_idx)) + text_idx * (shingle_size - 1)]
    )
    for text_shingles in np.split(shingles, np.cumsum(num_shingles)[:-1]):
        text_shingles.sort()
    run_starts, counts = find_runs(text_idx, shingles)
    weight = counts if weighted else np.ones_like(counts)
    return WeightedSets(len(texts), text_idx[run_starts], shingles[run_starts], weight)


def jaccard_matrix(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity of concatenated sets. The diagonal is not valid."""
    order = np.argsort(elements)
    _, counts = find_runs(elements[order])
    shared_counts = counts[counts > 1]
    row = np.repeat(np.arange(len(sizes)), sizes)[order[np.repeat(counts > 1, counts)]]
    column = np.repeat(np.arange(len(shared_counts)), shared_counts)
    offsets = counts_to_offsets(shared_counts)

    intersection = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(shared_counts), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(shared_counts))
        entries = slice(offsets[start], offsets[end])
        incidence = np.zeros((len(sizes), end - start), np.float32)
        incidence[row[entries], column[entries] - start] = 1
        intersection += incidence @ incidence.T
    return intersection / (sizes[:, None] + sizes - intersection)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets delimiting each text."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    tokens = token_lists.flatten().dictionary_encode()
    offsets = token_lists.offsets.to_numpy()
    stripped = pc.replace_substring_regex(tokens.dictionary, r"[^\pL\pM\pN]+", "")
    has_alnum = byte_lengths(stripped) > 0
    token_idx = tokens.indices.to_numpy()
    normalized = pc.if_else(has_alnum, stripped, tokens.dictionary).cast(pa.binary())
    hashes = np.fromiter(map(xxh3_64_intdigest, to_python_list(normalized)), np.uint64)

    is_word = has_alnum[token_idx]
    only_symbols = np.repeat(
        np.diff(counts_to_offsets(is_word)[offsets]) == 0, np.diff(offsets)
    )
    is_word[only_symbols] = byte_lengths(normalized)[token_idx[only_symbols]] > 0
    return hashes[token_idx[is_word]], counts_to_offsets(is_word)[offsets]
