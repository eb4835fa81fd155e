"""SentencePiece vocabulary and construction of word segmentation lattices."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from envspark.llm.arrays import counts_to_offsets, chunk_by_size, find_runs
from envspark.llm.batches import to_binary_array, byte_lengths, flatten_bytes

# Build the lattice in chunks that fit in the CPU cache.
_CACHED_BYTES = 1 << 15


class Lattice(NamedTuple):
    """Segmentation graph with byte positions in concatenated words as nodes and pieces as edges.

    A node's outgoing edges are contiguous, longest first, and its id is its first edge's index.
    ``entry`` holds each word's start node; the other arrays are indexed by edge. ``target`` is -1
    at the end of a word. ``log_chance`` is the edge's log transition probability, marginalized
    over all paths to the end of the word.
    """

    entry: np.ndarray
    target: np.ndarray
    is_last: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    log_chance: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Piece bytes and log probabilities, indexed by piece id. Special pieces have empty bytes.

    ``byte_ids`` holds the 256 byte fallback ids, used where no piece matches. ``leading_space``
    prepends a space to each text so that its first word is tokenized like any other.
    """

    pieces: tuple[bytes, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    leading_space: bool = True

    @classmethod
    def read(cls, model_file: str) -> PieceModel:
        """Load a SentencePiece model with byte fallback, ignoring its normalization rules.

        BPE scores are only ranks, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it can't encode every text"
            )

        def piece_to_bytes(piece: int) -> bytes:
            if model.is_byte(piece):
                return bytes([byte_ids.index(piece)])
            special = (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            )
            return (
                b"" if special else model.id_to_piece(piece).replace("▁", " ").encode()
            )

        scores = np.array([model.get_score(piece) for piece in ids])
        if np.array_equal(scores, np.round(scores)):
            frequency = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequency / frequency.sum())
        leading_space = model.encode("a", out_type=str)[0].startswith("▁")
        return cls(
            tuple(map(piece_to_bytes, ids)),
            tuple(scores.tolist()),
            byte_ids,
            leading_space,
        )

    def lattice(self, words: pa.Array, alpha: float) -> Lattice:
        """Build the words' lattice, weighting each path by its probability raised to ``alpha``."""
        sublattices, num_edges = [], 0
        for chunk in [slice(0), *chunk_by_size(byte_lengths(words), _CACHED_BYTES)]:
            sublattice = self._small_lattice(words[chunk], alpha, num_edges)
            sublattices.append(sublattice)
            num_edges += len(sublattice.piece)
        return Lattice(*map(np.concatenate, zip(*sublattices, strict=True)))

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets`` to bytes, keeping any leading space."""
        data, byte_offsets = flatten_bytes(self._spellings.take(ids))
        return to_binary_array(data, byte_offsets[offsets])

    def _small_lattice(
        self, words: pa.Array, alpha: float, edge_offset: int
    ) -> Lattice:
        data, offsets = flatten_bytes(words)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        remaining = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        matches = self._matches(data, remaining)
        degree = np.bincount(
            np.concatenate([node for node, _, _ in matches]), minlength=len(data)
        )
        unmatched = np.flatnonzero(degree == 0)
        matches.append((unmatched, 1, np.array(self.byte_ids)[data[unmatched]]))
        degree[unmatched] = 1

        # Order edges by their node's distance from the end of the word, to match the backward pass.
        order = np.argsort(remaining, kind="stable")
        bounds = counts_to_offsets(degree[order])
        cursor = np.empty(len(data), np.int64)
        cursor[order] = bounds[1:]
        next_node, piece = np.empty((2, bounds[-1]), np.int64)
        for node, size, matched_ids in matches:
            cursor[node] = edge = cursor.take(node) - 1
            next_node[edge], piece[edge] = node + size, matched_ids

        # Only word-final pieces lead to the start of the next word, so `log_beta` stays 0 there.
        log_prob = alpha * self._scores.take(piece)
        log_beta = np.zeros(len(data) + 1)
        is_inner = np.ones(len(data) + 1, bool)
        is_inner[offsets] = False
        for start, count in zip(*find_runs(remaining[order]), strict=True):
            nodes = order[start : start + count]
            edges = slice(bounds[start], bounds[start + count])
            log_mass = log_prob[edges] + log_beta.take(next_node[edges])
            log_total = np.logaddexp.reduceat(
                log_mass, bounds[start : start + count] - edges.start
            )
            log_prob[edges] = log_mass - log_total.repeat(degree[nodes])
            log_beta[nodes] = log_total * is_inner[nodes]

        node_ids = (cursor + edge_offset).astype(np.int32)
        is_last = np.zeros(len(piece), bool)
        is_last[bounds[1:] - 1] = True
        target = np.where(is_inner, np.append(node_ids, np.int32(0)), -1).take(
            next_node
        )
        sizes = self._lengths.take(piece)
        return Lattice(
            node_ids[offsets[:-1]], target, is_last, sizes, piece.astype("i4"), log_prob
        )

    def _matches(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> list[tuple[np.ndarray, int, np.ndarray]]:
        """Return vocabulary matches as (start nodes, length, piece ids), by ascending length."""
        children, piece_by_state = self._trie
        node = np.arange(len(data))
        state = children.take(data)
        matches = []
        for size in itertools.count(1):
            piece = piece_by_state.take(state)
            matched = np.flatnonzero(piece >= 0)
            matches.append((node.take(matched), size, piece.take(matched)))
            active = np.flatnonzero((state > 0) & (remaining > size))
            if not len(active):
                break
            node = node.take(active)
            remaining = remaining.take(active)
            state = children.take(state.take(active) << 8 | data[size:].take(node))
        return matches

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie transitions by state and byte (0 if absent), and the piece ending at each state."""
        edges: dict[int, int] = {}
        finals, fallback_ids = {}, set(self.byte_ids)
        for piece, piece_bytes in enumerate(self.pieces):
            if piece_bytes and piece not in fallback_ids:
                state = 0
                for byte in piece_bytes:
                    state = edges.setdefault(state * 256 + byte, len(edges) + 1)
                finals[state] = piece
        children = np.zeros((len(edges) + 1) * 256, np.int32)
        piece_by_state = np.full(len(edges) + 1, -1, np.int32)
        children[list(edges)], piece_by_state[list(finals)] = list(
            edges.values()
        ), list(finals.values())
        return children, piece_by_state

    @cached_property
    def _scores(self) -> np.ndarray:
        return np.array(self.scores)

    @cached_property
    def _lengths(self) -> np.ndarray:
        lengths = list(map(len, self.pieces))
        return np.array(lengths, np.min_scalar_type(max(lengths)))

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.pieces, pa.large_binary())
