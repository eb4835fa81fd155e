"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its
minimizer, the smallest hash of the k-grams it contains, so equal windows have equal anchors.
Consecutive windows with the same anchor form a *segment*. Repartitioning segments by anchor
sends all occurrences of a window across the corpus to the same task. Each task indexes its
segments in small shards, merges the shards' BWTs, and keeps only the earliest occurrence in
each interval of suffixes that share a full window as a prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from envspark.functions.expressions import with_optimizer_barrier
from envspark.llm import burrows_wheeler
from envspark.llm.arrays import (
    SPLITMIX_GAMMA,
    counts_to_offsets,
    chunk_by_size,
    ragged_indices,
    run_start_mask,
    find_runs,
)
from envspark.llm.batches import (
    Batches,
    byte_lengths,
    flatten_bytes,
    map_batches,
    to_python_list,
    make_text_udf,
    text_or_empty,
    chunk_text_batches,
    align_batches_to_groups,
)
from envspark.workspace import write_scratch_table, temporary_table

# Documents are keyed by id and text hash. Key order determines which occurrence is earlier.
_DOCUMENT_KEYS = ("id", "variant")
_RUNS_SCHEMA = "id long, variant long, start int, windows int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MAX_ID = 2**63 - 1
_MAX_WINDOW_BYTES = 100_000

# Anchor k-gram sizes as fractions of the window size. Skewed anchors are split using the next one.
_ANCHOR_FRACTIONS = (0.32, 0.64, 0.88, 1.0)

_SCAN_BYTES = 1 << 14
_SHARD_BYTES = 8_000
_MERGE_BYTES = 30_000


class _Segments(NamedTuple):
    """Each segment's text index, offset, window count, anchor, and if the anchor recurs in it."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def with_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = 8192,
) -> DataFrame:
    """Add a ``repeated_spans`` column with the byte ranges that duplicate earlier text.

    Spans cover every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a
    smaller id, or at an earlier offset in the same document. They are maximal, sorted, half-open
    ``[start, end)`` ranges. ``crowd`` is the skew threshold: anchors with more distinct segments
    than this are split, which bounds task memory without affecting the result.

    All rows and columns are preserved, except that an existing ``repeated_spans`` is replaced.
    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same spans; other ties on id are broken by text hash.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")
    text = text_or_empty(text_column)
    key = struct(
        coalesce(col(id_column).cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(text).alias("variant"),
    )
    texts = documents.select(key.alias("key"), text.cast("binary").alias("bytes"))
    texts = texts.select("key.*", "bytes")
    with ExitStack() as temp_tables:

        def materialize(df: DataFrame) -> DataFrame:
            return temp_tables.enter_context(temporary_table(df))

        with temporary_table(
            _compute_segment_anchors(texts, min_bytes, _ANCHOR_FRACTIONS[0])
        ) as segment_anchors:
            candidates = materialize(_filter_repeated_anchors(segment_anchors))
        # Materialize here so the text and segment shuffles don't occupy disk at the same time.
        occurrences = materialize(_extract_segment_bytes(candidates, texts, min_bytes))
        segments = _split_skewed_anchors(occurrences, min_bytes, crowd, materialize)
        spans = write_scratch_table(
            _build_repeated_spans(
                candidates, _find_first_occurrences(segments, min_bytes), min_bytes
            )
        )

    keyed_rows = documents.select(key.alias("key"), struct("*").alias("row"))
    spans_or_empty = coalesce("spans", array().cast(_SPANS_TYPE))
    join_condition = [col(f"key.{name}") == col(name) for name in _DOCUMENT_KEYS]
    return (
        keyed_rows.join(spans, join_condition, "left")
        .select(col("row").withField("repeated_spans", spans_or_empty).alias("row"))
        .select("row.*")
    )


def drop_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from each text.

    Texts without spans, including nulls, are unchanged. Rows emptied by the removal are dropped.
    """
    wrapped = documents.select(
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
        struct("*").alias("row"),
    )
    has_no_spans = size("repeated_spans") == 0
    return (
        with_repeated_spans(wrapped, min_bytes)
        .select("*", with_optimizer_barrier(rest=remove_spans_as_text("text")))
        .filter(has_no_spans | (col("rest") != ""))
        .withColumn("rest", when(isnotnull("text"), col("rest")))
        .select(col("row").withField(text_column, col("rest")).alias("row"))
        .select("row.*")
    )


def remove_spans_as_bytes(
    text: Column | str, spans: Column | str = "repeated_spans"
) -> Column:
    """Return the text's UTF-8 bytes with the spans removed."""

    def remove_bytes(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _split_around_spans(texts, span_lists)],
            pa.binary(),
        )

    return make_text_udf(remove_bytes, "binary")(
        text_or_empty(text).cast("binary"), spans
    )


def remove_spans_as_text(
    text: Column | str, spans: Column | str = "repeated_spans"
) -> Column:
    """Remove characters that fully or partially overlap a span. Null text becomes empty."""

    def remove_chars(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        remainders = _split_around_spans(texts, span_lists)
        cleaned = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in remainders
        ]
        return pa.array(cleaned, pa.string())

    return make_text_udf(remove_chars, "string")(
        text_or_empty(text).cast("binary"), spans
    )


def _compute_segment_anchors(
    texts: DataFrame, window_size: int, fraction: float
) -> DataFrame:
    """Compute the position and anchor of every segment.

    Segments whose anchor repeats within a batch are flagged as ``known`` duplicate candidates.
    Only one representative (``delegate``) per anchor and batch needs to be shuffled, regardless
    of the anchor's frequency.
    """

    def compute_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, "bytes", 16 << 20):
            row, start, num_windows, anchors, is_candidate = _segment_texts(
                batch["bytes"], window_size, fraction
            )
            order = np.argsort(anchors)
            run_starts, counts = find_runs(anchors[order])
            is_candidate[order] |= np.repeat(counts > 1, counts)
            is_representative = np.zeros(len(row), bool)
            is_representative[order[run_starts]] = True
            columns = {name: batch[name].take(row) for name in _DOCUMENT_KEYS}
            columns |= {"start": start, "windows": num_windows, "anchor": anchors}
            yield pa.record_batch(
                {**columns, "known": is_candidate, "delegate": is_representative}
            )

    return map_batches(
        texts,
        compute_anchors,
        f"{_RUNS_SCHEMA}, anchor long, known boolean, delegate boolean",
    )


def _filter_repeated_anchors(segment_anchors: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once; only these can have duplicate windows."""
    anchor_window = Window.partitionBy("anchor")
    cross_batch_matches = (
        segment_anchors.filter("delegate")
        .drop("delegate")
        .withColumn("delegates", F.count("*").over(anchor_window))
        .filter((col("delegates") > 1) & ~col("known"))
    )
    columns = [*_DOCUMENT_KEYS, "start", "windows", "anchor"]
    return cross_batch_matches.select(*columns).union(
        segment_anchors.filter("known").select(*columns)
    )


def _extract_segment_bytes(
    candidates: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Join candidate segments to their source texts and extract each segment's bytes."""

    def with_bytes(run: Column) -> Column:
        content = substring("bytes", run.start + 1, run.windows + window_size - 1)
        return struct(
            run.start.alias("start"), run.anchor.alias("anchor"), content.alias("bytes")
        )

    return (
        candidates.groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(struct("start", "windows", "anchor")).alias("segments"))
        .join(texts, list(_DOCUMENT_KEYS))
        .select(*_DOCUMENT_KEYS, inline(transform("segments", with_bytes)))
    )


def _split_skewed_anchors(
    segments: DataFrame,
    window_size: int,
    skew_threshold: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep the earliest copy of each segment and resegment skewed anchors with longer k-grams.

    The final anchor hashes the whole window, which leaves only one segment per anchor.
    """
    unskewed_parts = []
    for fraction in _ANCHOR_FRACTIONS[1:]:
        segments = materialize(_deduplicate_segments(segments))
        anchor_counts = segments.groupBy("anchor").count()
        skewed = materialize(
            anchor_counts.filter(col("count") > skew_threshold).select("anchor")
        )
        if skewed.isEmpty():
            break
        unskewed_parts.append(segments.join(skewed, "anchor", "left_anti"))
        segments = _resegment(
            segments.join(skewed, "anchor", "left_semi"), window_size, fraction
        )
    else:
        segments = _deduplicate_segments(segments)
    return reduce(DataFrame.unionByName, unskewed_parts, segments)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor", "bytes")
        .agg(F.min(struct(*_DOCUMENT_KEYS, "start")).alias("earliest"))
        .select("earliest.*", "anchor", "bytes")
    )


def _resegment(segments: DataFrame, window_size: int, fraction: float) -> DataFrame:
    def split_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, "bytes", 1 << 18):
            row, local_offset, num_windows, anchors, _ = _segment_texts(
                batch["bytes"], window_size, fraction
            )
            parent_cols = {
                name: batch[name].take(row) for name in (*_DOCUMENT_KEYS, "start")
            }
            child_cols = {
                "windows": num_windows,
                "skipped": local_offset,
                "anchor": anchors,
            }
            yield pa.record_batch(
                {**parent_cols, **child_cols, "bytes": batch["bytes"].take(row)}
            )

    subsegments = map_batches(
        segments,
        split_segments,
        f"{_RUNS_SCHEMA}, skipped int, anchor long, bytes binary",
    )
    return subsegments.select(
        *_DOCUMENT_KEYS,
        (col("start") + col("skipped")).alias("start"),
        "anchor",
        substring("bytes", col("skipped") + 1, col("windows") + window_size - 1).alias(
            "bytes"
        ),
    )


def _find_first_occurrences(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence."""

    def merge_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "anchor"):
            starts, _ = find_runs(batch["anchor"].to_numpy())
            sizes = np.add.reduceat(byte_lengths(batch["bytes"]), starts)
            bounds = np.append(starts, len(batch))
            for chunk in chunk_by_size(sizes, _MERGE_BYTES):
                yield _find_earliest_windows(
                    batch[bounds[chunk.start] : bounds[chunk.stop]], window_size
                )

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(by_anchor, merge_shards, _RUNS_SCHEMA)


def _find_earliest_windows(
    segments: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    """Build and merge per-shard BWTs, then select the earliest window in each suffix interval."""
    segments = segments.sort_by([(name, "ascending") for name in _DOCUMENT_KEYS])
    data, offsets = flatten_bytes(segments["bytes"])
    transforms, suffixes = [], []
    for shard in chunk_by_size(np.diff(offsets), _SHARD_BYTES):
        shard_start = offsets[shard.start]
        symbols, suffix_array = burrows_wheeler.transform(
            data[shard_start : offsets[shard.stop]]
        )
        transforms.append(symbols)
        suffixes.append(shard_start + suffix_array)
    index = burrows_wheeler.merge(transforms, window_size)

    # Exclude suffixes with less than a full window left in their segment.
    segment, local_offset = ragged_indices(np.diff(offsets) - window_size + 1)
    window_by_offset = np.full(len(data), -1)
    window_by_offset[offsets[segment] + local_offset] = np.arange(len(segment))
    sorted_windows = window_by_offset[np.concatenate(suffixes)[index.interleave]]
    valid = np.flatnonzero(sorted_windows >= 0)
    intervals, sizes = find_runs(
        np.cumsum(index.common_prefixes(index.interleave[valid]) < window_size)
    )
    sorted_windows = sorted_windows[valid]

    doc_rank = np.cumsum(
        run_start_mask(*(segments[name].to_numpy() for name in _DOCUMENT_KEYS))
    )
    start = segments["start"].to_numpy()[segment] + local_offset
    position = (doc_rank[segment] << 32 | start)[sorted_windows]
    min_position = np.repeat(np.minimum.reduceat(position, intervals), sizes)
    earliest = np.sort(sorted_windows[position == min_position])

    run_starts, lengths = find_runs(
        segment[earliest], earliest - np.arange(len(earliest))
    )
    run_starts = earliest[run_starts]
    keys = {name: segments[name].take(segment[run_starts]) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        {
            **keys,
            "start": start[run_starts].astype(np.int32),
            "windows": lengths.astype(np.int32),
        }
    )


def _build_repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window_size: int
) -> DataFrame:
    """Merge candidate windows that are not first occurrences into per-document ``spans``."""

    def to_boundary_events(
        runs: DataFrame, candidate_delta: int, first_delta: int
    ) -> DataFrame:
        endpoints = ((col("start"), 1), (col("start") + col("windows"), -1))
        events = [
            struct(
                position.alias("at"),
                lit(sign * candidate_delta).alias("suspect"),
                lit(sign * first_delta).alias("first"),
            )
            for position, sign in endpoints
        ]
        return runs.select(*_DOCUMENT_KEYS, inline(array(*events)))

    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("at")
    is_repeated = (F.sum("suspect").over(doc_window) > 0) & (
        F.sum("first").over(doc_window) == 0
    )
    repeated_ranges = (
        to_boundary_events(candidates, 1, 0)
        .union(to_boundary_events(first_occurrences, 0, 1))
        .groupBy(*_DOCUMENT_KEYS, "at")
        .agg(F.sum("suspect").alias("suspect"), F.sum("first").alias("first"))
        .filter((col("suspect") != 0) | (col("first") != 0))
        .withColumns(
            {
                "repeated": is_repeated,
                "end": lead("at").over(doc_window) + window_size - 1,
            }
        )
        .filter("repeated")
    )
    is_span_start = col("at") > lag("end", default=-1).over(doc_window)
    return (
        repeated_ranges.withColumn("opens", is_span_start.cast("int"))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "span")
        .agg(F.min("at").alias("start"), F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _segment_texts(texts: pa.Array, window_size: int, fraction: float) -> _Segments:
    data, offsets = flatten_bytes(texts)
    gram_size = max(1, round(window_size * fraction))
    starts, anchors, anchor_hits = ([np.empty(0, np.int64)] for _ in range(3))
    for base in range(0, len(data) - window_size + 1, _SCAN_BYTES):
        hashes = _compute_rolling_hashes(
            data[base : base + _SCAN_BYTES + window_size - 1], window_size, gram_size
        )
        minimizers = _sliding_minimum(hashes, window_size - gram_size + 1)
        run_starts = run_start_mask(minimizers)
        low, high = offsets.searchsorted([base, base + len(run_starts)])
        run_starts[offsets[low:high] - base] = True
        run_starts = np.flatnonzero(run_starts)
        starts.append(base + run_starts)
        anchors.append(minimizers[run_starts])
        anchor_hits.append(
            base + np.flatnonzero(hashes[window_size - gram_size :] == minimizers)
        )
    start, anchor, hits = map(np.concatenate, (starts, anchors, anchor_hits))
    text_idx = offsets.searchsorted(start, "right") - 1
    run_starts = run_start_mask(text_idx, anchor)
    text_idx = text_idx[run_starts]
    start = start[run_starts]
    anchor = anchor[run_starts]
    end = np.minimum(
        start + np.diff(start, append=len(data)),
        offsets[text_idx + 1] - window_size + 1,
    )

    # Only periodic text keeps the same anchor for more windows than a single k-gram can appear in.
    max_windows = window_size - gram_size + 1
    run, part = ragged_indices(np.maximum(-((start - end) // max_windows), 0))
    text_idx = text_idx[run]
    start = start[run] + part * max_windows
    num_windows = np.minimum(end[run] - start, max_windows).astype(np.int32)
    anchor_recurs = (
        np.append(hits, len(data))[hits.searchsorted(start, "right")]
        < start + num_windows
    )
    return _Segments(
        text_idx,
        (start - offsets[text_idx]).astype(np.int32),
        num_windows,
        anchor[run],
        anchor_recurs,
    )


def _compute_rolling_hashes(
    data: np.ndarray, window_size: int, gram_size: int
) -> np.ndarray:
    """Compute the rolling hash of every substring of ``gram_size`` bytes."""
    powers, inverses = _compute_hash_powers(_SCAN_BYTES + window_size)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    hashes *= inverses[: len(hashes)]
    hashes ^= hashes >> 32
    hashes *= SPLITMIX_GAMMA
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@lru_cache(maxsize=1)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute powers of the rolling hash base and their inverses modulo 2 ** 64."""
    inverse = np.uint64(pow(int(SPLITMIX_GAMMA), -1, 2**64))
    return np.cumprod(np.full(count, SPLITMIX_GAMMA)), np.cumprod(
        np.full(count, inverse)
    )


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the parts of each text that fall outside its spans."""
    starts, ends = (
        spans.flatten().field(name).to_numpy().tolist() for name in ("start", "end")
    )
    offsets = counts_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    for text, low, high in zip(
        to_python_list(texts), offsets[:-1], offsets[1:], strict=True
    ):
        gaps = zip([0, *ends[low:high]], [*starts[low:high], len(text)], strict=True)
        yield [text[start:end] for start, end in gaps]
