"""Sample distinct SentencePiece segmentations and decode piece ids back to text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when, xxhash64
from pyspark.sql.types import StructType

from envspark.llm.arrays import random_uint64, counts_to_offsets, chunk_by_size
from envspark.llm.batches import (
    Batches,
    to_binary_array,
    byte_lengths,
    flatten_bytes,
    map_batches,
    to_python_list,
    make_text_udf,
    text_or_empty,
    chunk_text_batches,
)
from envspark.llm.lattice_search import LatticeSearch, log_inclusion
from envspark.llm.piece_model import PieceModel

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_chance double, log_inclusion double, decodes boolean"

# Share one lattice across a large chunk of text, but search in small chunks that fit the CPU cache.
_LATTICE_BYTES = 4 << 20
_SEARCH_BYTES = 1 << 17


def sample_segmentations(
    documents: DataFrame,
    model: PieceModel,
    num_samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample ``num_samples`` distinct segmentations of each full text, without replacement.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to ``alpha``. Returns the id, ``sample`` (zero-based draw order), the piece ``ids``,
    ``log_chance`` (log probability) and ``log_inclusion`` (log inclusion probability). Weighting
    by exp(log_chance - log_inclusion) gives unbiased estimates of sums over all segmentations.
    ``decodes`` indicates whether the ids round-trip to the original text.

    Sampling depends only on ``seed``, the id and the text, so retries and duplicate rows produce
    identical output. A text with fewer segmentations than requested yields all of them; a null or
    empty text yields one with no ids. A null id is a valid key, and other columns are ignored.
    """
    if num_samples < 1:
        raise ValueError("samples must be positive")
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def sample_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, "text", _LATTICE_BYTES):
            yield from _sample_chunk(batch, model_bc.value, num_samples, alpha)

    text = text_or_empty(text_column)
    if model.leading_space:
        text = when(text != "", concat(lit(" "), text)).otherwise(text)
    texts = documents.select(
        col(id_column).alias("id"),
        xxhash64(lit(seed), col(id_column).cast("string")).alias("seed"),
        text.cast("binary").alias("text"),
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_SAMPLES_SCHEMA)])
    return map_batches(texts, sample_batches, schema).withColumnRenamed("id", id_column)


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array decodes to an empty string.

    Null, special and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        pieces = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (pieces >= 0) & (pieces < len(model_bc.value.pieces))
        offsets = counts_to_offsets(in_vocab)[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        prefix = b" " if model_bc.value.leading_space else b""
        raw_texts = to_python_list(model_bc.value.spell(pieces[in_vocab], offsets))
        texts = [
            text.removeprefix(prefix).decode(errors="replace") for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    return make_text_udf(decode, "string")(ids)


def _sample_chunk(
    batch: pa.RecordBatch, model: PieceModel, num_samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    # Pieces never cross word boundaries, so build the lattice only once per distinct word.
    data, offsets = flatten_bytes(batch["text"])
    bounds = _find_word_boundaries(data, offsets)
    words = to_binary_array(data, bounds).dictionary_encode()
    search = LatticeSearch(model.lattice(words.dictionary, alpha))
    nodes = search.lattice.entry.take(words.indices)
    first_word = bounds.searchsorted(offsets)

    for chunk in chunk_by_size(np.diff(offsets), _SEARCH_BYTES):
        starts = first_word[chunk.start : chunk.stop + 1]
        chunk_nodes, chunk_bounds = (
            nodes[starts[0] : starts[-1]],
            bounds[starts[0] : starts[-1] + 1],
        )
        # A word's random stream depends only on its row's seed and its offset within that row.
        base_seeds = batch["seed"][chunk].to_numpy() - offsets[chunk]
        word_seeds = (base_seeds.repeat(np.diff(starts)) + chunk_bounds[:-1]).view(
            np.uint64
        )
        paths = [
            search.descend(chunk_nodes, chunk_bounds - chunk_bounds[0], seeds)
            for seeds in random_uint64(word_seeds, np.arange(num_samples)[:, None])
        ]
        yield _build_sample_batch(batch[chunk], paths, search, model)


def _build_sample_batch(
    batch: pa.RecordBatch,
    paths: list[np.ndarray],
    search: LatticeSearch,
    model: PieceModel,
) -> pa.RecordBatch:
    """Build the output batch from independently sampled paths that each cover all input texts."""
    samples, ids = [], []
    spans = pairwise(counts_to_offsets(byte_lengths(batch["text"])).tolist())
    for row, (seed, (start, end)) in enumerate(
        zip(batch["seed"].to_pylist(), spans, strict=True)
    ):
        row_paths = [path[start:end] for path in paths]
        num_paths, threshold = search.top_paths(row_paths, Random(seed))
        for sample_idx, path in enumerate(row_paths[:num_paths]):
            edges = path.compress(path >= 0).astype(np.intp)
            ids.append(search.lattice.piece.take(edges))
            samples.append(
                (
                    row,
                    sample_idx,
                    search.lattice.log_chance.take(edges).sum(),
                    threshold,
                )
            )
    row, sample_idx, log_prob, threshold = map(np.array, zip(*samples, strict=True))
    pieces = np.concatenate(ids)
    offsets = counts_to_offsets(list(map(len, ids)))
    return pa.record_batch(
        {
            "id": batch["id"].take(row),
            "sample": sample_idx.astype(np.int32),
            "ids": pa.ListArray.from_arrays(offsets, pieces),
            "log_chance": log_prob,
            "log_inclusion": log_inclusion(log_prob, threshold),
            "decodes": pc.equal(model.spell(pieces, offsets), batch["text"].take(row)),
        }
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word boundary offsets. A word begins at the start of a text or of a run of spaces."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
