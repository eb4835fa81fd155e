"""Embedding deduplication: generate candidates with cap filters, then verify by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from envspark.functions.expressions import null_as_false
from envspark.llm.arrays import label_components, ragged_indices
from envspark.llm.batches import (
    Batches,
    flatten_lists,
    map_batches,
    align_batches_to_groups,
)
from envspark.llm.cap_filters import CapFilters
from envspark.llm.tiles import TILE_KEYS, replicate_to_tiles, iter_tile_slices
from envspark.operators.components import connected_components
from envspark.operators.skew import salted_join
from envspark.workspace import write_scratch_table, temporary_table

_DECODE_BATCH_SIZE = 512


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    miss_rate: float = 0.002,
    filters: CapFilters | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``min_cosine`` and keep one per connected component.

    Returns one row per id with ``n_links`` (the number of direct neighbors), ``component_id`` (the
    smallest id in its component) and ``kept`` (whether the row has that id). Links have no false
    positives. Unless ``filters`` is given, filters are sized for the largest group and for a
    false-negative rate of at most ``miss_rate`` at exactly ``min_cosine``. The rate is lower for
    more similar pairs.

    Vectors are compared only if they have the same dimensionality and, if ``group_column`` is set,
    the same non-null group. Null, empty and zero vectors, vectors with null or non-finite elements,
    and rows with a null id are never linked. Duplicate ids resolve to their smallest valid vector.
    Other columns are ignored, and empty input produces empty output.
    """
    ids = embeddings.select(col(id_column).cast("long").alias("id")).distinct()
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        vectors = materialize(
            _select_valid_vectors(embeddings, id_column, vector_column, group_column)
        )
        nodes = materialize(
            vectors.groupBy("content").agg(
                F.min("id").alias("node"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in ("group", "vector")),
            )
        )
        filters = filters or CapFilters.sized_for(
            _get_max_group_size(nodes), min_cosine, miss_rate
        )
        assignments = materialize(_assign_buckets(nodes, filters))
        members = _get_bucket_members(
            assignments, materialize(_find_candidate_buckets(assignments)), nodes
        )
        matches = materialize(_compare_vectors(members, min_cosine, block_rows))

        components = connected_components(matches.select(col("node").alias("a"), "b"))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        per_content = (
            nodes.join(link_counts, "node", "left")
            .join(components, "node", "left")
            .select(
                "content",
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
                coalesce("root", "node").alias("component_id"),
            )
        )
        per_id = salted_join(
            vectors.select("id", "content"), per_content, ["content"], "id"
        )
        duplicates = write_scratch_table(
            per_id.filter(col("n_links") > 0).drop("content")
        )

    component_id = coalesce("component_id", "id")
    return ids.join(duplicates, "id", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _select_valid_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, group_column: str | None
) -> DataFrame:
    """Select one valid vector per id and add a 128-bit ``content`` hash for exact deduplication."""
    df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        (col(group_column) if group_column else lit(0)).alias("group"),
        col(vector_column).alias("vector"),
    )
    is_valid = (
        isnotnull("id")
        & isnotnull("group")
        & forall("vector", lambda value: null_as_false(F.abs(value) < float("inf")))
        & exists("vector", lambda value: value != 0)
    )
    hash_parts = (
        xxhash64(lit(part), "group", "vector").alias(part) for part in ("high", "low")
    )
    return (
        df.filter(is_valid)
        .groupBy("id")
        .agg(F.min(struct("group", "vector")).alias("least"))
        .select("id", "least.*")
        .withColumn("content", struct(*hash_parts))
    )


def _get_max_group_size(nodes: DataFrame) -> int:
    return nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 0


def _assign_buckets(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Assign each ``node`` to one ``bucket`` per matching filter."""

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = _normalize_vectors(batch["vector"])
            lengths = np.diff(offsets)
            for length in np.unique(lengths):
                same_length = np.flatnonzero(lengths == length)
                for rows in np.array_split(
                    same_length, -(-len(same_length) // _DECODE_BATCH_SIZE)
                ):
                    row_idx, filter_ids = filters.decode(
                        values[offsets[rows, None] + np.arange(length)]
                    )
                    matches = batch.select(["node", "space"]).take(rows[row_idx])
                    yield matches.append_column("filter", pa.array(filter_ids))

    keyed_vectors = nodes.select(
        "node", xxhash64("group", size("vector")).alias("space"), "vector"
    )
    decoded = map_batches(
        keyed_vectors, decode_batches, "node long, space long, filter long"
    )
    return decoded.select("node", xxhash64("space", "filter").alias("bucket"))


def _find_candidate_buckets(assignments: DataFrame) -> DataFrame:
    """Return the buckets with more than one member, deduplicated by member set."""
    hash_parts = [
        bit_xor(xxhash64(lit(part), "node")).alias(part) for part in ("high", "low")
    ]
    return (
        assignments.groupBy("bucket")
        .agg(count("*").alias("size"), *hash_parts)
        .filter(col("size") > 1)
        .groupBy("size", "high", "low")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )


def _get_bucket_members(
    assignments: DataFrame, buckets: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each candidate bucket's vectors, listing their lower-id buckets in ``earlier``."""
    return (
        salted_join(assignments, buckets, ["bucket"], "node", counted_in="size")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("bucket", "size"))).alias("buckets"))
        .join(nodes, "node")
        .select("*", posexplode("buckets").alias("place", "shared"))
        .select(
            "shared.*",
            "node",
            "copies",
            "vector",
            F.slice("buckets.bucket", 1, col("place")).alias("earlier"),
        )
    )


def _compare_vectors(
    members: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return, per tile, each matched ``node``, its ``links`` count and a connected node ``b``.

    A pair is counted only in its first shared bucket to avoid double counting.
    """

    def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *TILE_KEYS):
            node_ids = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            vectors = _normalize_vectors(batch["vector"])
            earlier_buckets = flatten_lists(batch["earlier"])
            link_counts = np.zeros(len(node_ids), np.int64)
            roots = node_ids.copy()
            for left, right in iter_tile_slices(batch):
                is_match = (
                    _slice_matrix(*vectors, left) @ _slice_matrix(*vectors, right).T
                    >= min_cosine
                )
                if left == right:
                    is_match = np.triu(is_match, 1)
                if not is_match.any():
                    continue
                is_match &= ~_shared_bucket_mask(*earlier_buckets, left, right)
                link_counts[left] += is_match @ copies[right]
                link_counts[right] += copies[left] @ is_match
                left_idx, right_idx = np.nonzero(is_match)
                tile_nodes = node_ids[left.start : right.stop]
                labels = label_components(
                    len(tile_nodes), left_idx, right_idx + right.start - left.start
                )
                roots[left.start : right.stop] = tile_nodes[labels]
            yield pa.record_batch(
                {"node": node_ids, "links": link_counts, "b": roots}
            ).filter(link_counts > 0)

    num_blocks = ceil(col("size") / block_rows)
    tiles = replicate_to_tiles(members, pmod(xxhash64("node"), num_blocks), num_blocks)
    return map_batches(tiles, compare_batches, "node long, links long, b long")


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors and return their flattened float64 values and offsets."""
    values, offsets = flatten_lists(vectors)
    values = values.astype(np.float64)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    # Scaling by a power of two is lossless and avoids overflow or underflow when squaring.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths),
        offsets,
    )


def _slice_matrix(values: np.ndarray, offsets: np.ndarray, rows: slice) -> np.ndarray:
    return values[offsets[rows.start] : offsets[rows.stop]].reshape(
        rows.stop - rows.start, -1
    )


def _shared_bucket_mask(
    buckets: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) row pairs of a tile that share a bucket."""
    bounds = offsets[left.start : right.stop + 1]
    unique_buckets, bucket_idx = np.unique(
        buckets[bounds[0] : bounds[-1]], return_inverse=True
    )
    membership = np.zeros((len(bounds) - 1, len(unique_buckets)), np.float32)
    membership[ragged_indices(np.diff(bounds))[0], bucket_idx] = 1
    return (
        membership[: left.stop - left.start] @ membership[right.start - left.start :].T
        > 0
    )
