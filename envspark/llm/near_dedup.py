"""Near-duplicate detection using DartMinHash LSH and exact Jaccard verification.

Documents with identical shingles are collapsed into one *node*. Nodes that match on a band share a
*bucket* and are compared in two passes. The first compares each node with a *pivot*, the most
central node in its buckets, which resolves even very large near-duplicate groups in linear time.
The second compares bucket members that are still in different components, so no candidate edge
that would merge two clusters is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from envspark.llm.arrays import (
    random_uint64,
    label_components,
    mix64,
    counts_to_offsets,
    chunk_by_size,
    find_runs,
)
from envspark.llm.batches import (
    Batches,
    to_binary_array,
    byte_lengths,
    iter_group_slices,
    flatten_bytes,
    map_batches,
    text_or_empty,
    chunk_text_batches,
    align_batches_to_groups,
)
from envspark.llm.dart_minhash import compute_dart_signatures
from envspark.llm.shingles import jaccard_matrix, build_shingle_sets
from envspark.llm.tiles import TILE_KEYS, replicate_to_tiles, iter_tile_slices
from envspark.operators.components import connected_components
from envspark.operators.skew import salted_join
from envspark.workspace import temporary_table

Materializer = Callable[[DataFrame], DataFrame]

# The two halves of a 128-bit hash of a text's weighted shingles.
_CONTENT_HASH_COLUMNS = ["high", "low"]

# A text's load is its byte size, with a floor of _MIN_ROW_BYTES to also bound the rows per block.
_BLOCK_BYTES = 2 << 20
_MIN_ROW_BYTES = 4 << 10
_CHUNK_BYTES = 1 << 20

# Prune a pair only if its signature match count is more than this many standard deviations below
# the count expected at the threshold.
_MARGIN = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters.

    Two texts are near-duplicates if their shingles of ``words`` words have a Jaccard similarity of
    at least ``threshold``. If ``weighted``, shingles are weighted by frequency. The number of bands,
    each with ``band_size`` values, keeps the false negative rate below ``miss`` for a pair at the
    threshold. Low thresholds require a very large number of bands unless ``band_size`` is reduced.
    """

    threshold: float = 0.8
    words: int = 5
    weighted: bool = True
    band_size: int = 5
    miss: float = 5e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and miss between 0 and 1"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_size
        return math.ceil(math.log(self.miss, band_miss_prob)) if band_miss_prob else 1

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching signature coordinates for a pair to be verified exactly."""
        expected = self.coordinates * self.threshold
        return expected - _MARGIN * math.sqrt(expected * (1 - self.threshold))


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_load: int = _BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per id with ``class_id`` and ``kept``.

    ``class_id`` is the smallest id in the document's connected component, and ``kept`` is true for
    that id. ``block_load`` is the approximate maximum bytes of text on each side of a comparison,
    which bounds memory per task.

    Null, empty and blank texts are duplicates of each other. Rows with the same id are treated as
    one document, which can match on any of its texts. A null id matches nothing and is kept. Other
    columns are ignored. Empty input returns an empty result.
    """
    rows = documents.select(
        col(id_column).cast("long").alias("node"),
        text_or_empty(text_column).alias("text"),
    )
    texts = rows.filter(isnotnull("node"))
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        sketches = materialize(_compute_sketches(texts, similarity))
        nodes = materialize(
            sketches.groupBy(*_CONTENT_HASH_COLUMNS).agg(
                F.min("node").alias("node"),
                F.max("load").alias("load"),
                *(first(name).alias(name) for name in ("buckets", "marks")),
            )
        )
        representatives = nodes.select(*_CONTENT_HASH_COLUMNS, col("node").alias("b"))
        duplicate_edges = sketches.select(
            *_CONTENT_HASH_COLUMNS, col("node").alias("a")
        )
        duplicate_edges = salted_join(
            duplicate_edges, representatives, _CONTENT_HASH_COLUMNS, "a"
        ).select("a", "b")

        members = materialize(_get_bucket_members(nodes, materialize))
        candidates = materialize(
            texts.join(members.select("node").distinct(), "node").distinct()
        )
        groups = _group_by_pivot(members, block_load, materialize)
        pivot_edges = materialize(_verify_groups(groups, candidates, similarity))
        unresolved_tiles = _build_unresolved_tiles(
            members, pivot_edges, nodes, block_load, materialize
        )
        remaining_edges = _verify_groups(
            _find_candidate_groups(unresolved_tiles, similarity), candidates, similarity
        )
        roots = connected_components(
            duplicate_edges.union(pivot_edges).union(remaining_edges)
        )

    cluster_id = coalesce("root", "node")
    return (
        rows.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select(
            col("node").alias(id_column),
            cluster_id.alias("class_id"),
            cluster_id.eqNullSafe(col("node")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return rows whose ids :func:`cluster_near_duplicates` keeps, deduplicated by id and text."""
    clusters = cluster_near_duplicates(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    duplicates = clusters.filter(~col("kept"))
    retained = documents.join(
        duplicates, documents[id_column] == duplicates[id_column], "left_anti"
    )
    return retained.dropDuplicates([id_column, text_column])


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's content hash, ``load``, LSH ``buckets`` and ``marks``.

    ``marks`` is a compact signature holding the low byte of each coordinate.
    """

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, "text", _CHUNK_BYTES, least=512):
            shingle_sets = build_shingle_sets(
                batch["text"], similarity.words, similarity.weighted
            )
            signatures = compute_dart_signatures(shingle_sets, similarity.coordinates)
            buckets = (
                signatures.reshape(-1, similarity.band_size).sum(axis=1).view(np.int64)
            )
            hashes, (starts, _) = random_uint64(
                shingle_sets.element, shingle_sets.weight
            ), find_runs(shingle_sets.owner)
            signature_bytes = signatures.astype(np.uint8)
            offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "high": np.add.reduceat(hashes, starts).view(np.int64),
                    "low": np.add.reduceat(mix64(hashes), starts).view(np.int64),
                    "load": np.maximum(
                        byte_lengths(batch["text"]), _MIN_ROW_BYTES, dtype=np.int64
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        offsets * similarity.bands, buckets
                    ),
                    "marks": to_binary_array(
                        signature_bytes, offsets * similarity.coordinates
                    ),
                }
            )

    schema = (
        "node long, high long, low long, load long, buckets array<long>, marks binary"
    )
    return map_batches(texts, sketch_batches, schema)


def _get_bucket_members(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the members of non-singleton buckets, with their ``load`` and the bucket ``size``."""
    members = nodes.select("node", "load", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return salted_join(
        members, materialize(shared_buckets), ["bucket"], "node", counted_in="size"
    )


def _group_by_pivot(
    members: DataFrame, block_load: int, materialize: Materializer
) -> DataFrame:
    """Build size-bounded groups, each containing a pivot and nodes assigned to it.

    A node's pivot is the member of its buckets with the most LSH collisions. In a group of
    near-duplicates, this is usually the original document.
    """
    collision_counts = (
        members.groupBy("node", "load")
        .agg(F.sum("size").alias("collisions"), collect_list("bucket").alias("buckets"))
        .select("node", "load", "collisions", explode("buckets").alias("bucket"))
    )
    pivots = collision_counts.groupBy("bucket").agg(
        F.max(struct("collisions", "node")).alias("pivot"), count("*").alias("size")
    )
    assignments = materialize(
        salted_join(
            members.drop("size"),
            materialize(pivots),
            ["bucket"],
            "node",
            counted_in="size",
        )
        .groupBy("node", "load")
        .agg(F.max("pivot").node.alias("pivot"))
        .filter(col("node") != col("pivot"))
    )
    sizes = assignments.groupBy("pivot").agg(
        _count_blocks(F.sum("load"), block_load).alias("blocks"),
        count("*").alias("size"),
    )
    group_id = xxhash64("pivot", pmod(xxhash64("node"), "blocks"))
    return (
        salted_join(assignments, sizes, ["pivot"], "node", counted_in="size")
        .select(
            group_id.alias("group"),
            posexplode(array("pivot", "node")).alias("turn", "node"),
        )
        .distinct()
    )


def _build_unresolved_tiles(
    members: DataFrame,
    pivot_edges: DataFrame,
    nodes: DataFrame,
    block_load: int,
    materialize: Materializer,
) -> DataFrame:
    """Build comparison tiles for buckets that still span several components after the pivot pass.

    Nodes that ``pivot_edges`` maps to the same node form one ``component``. Members of a bucket's
    largest component don't need to be compared with each other, so they go into separate blocks
    that are paired only with the remaining blocks.
    """
    labelled = members.join(pivot_edges.toDF("node", "leader"), "node", "left").select(
        "bucket", "node", "load", coalesce("leader", "node").alias("component")
    )
    buckets = materialize(
        labelled.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"), count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            max_by("component", "load").alias("largest"),
            _count_blocks(F.max("load"), block_load).alias("inner_blocks"),
            _count_blocks(F.sum("load") - F.max("load"), block_load).alias(
                "outer_blocks"
            ),
            F.sum("size").alias("size"),
        )
        .filter(col("outer_blocks") > 0)
    )
    unresolved = salted_join(labelled, buckets, ["bucket"], "node", counted_in="size")
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    tiles = replicate_to_tiles(
        unresolved.join(nodes.select("node", "marks"), "node"),
        block=when(in_largest, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
            pmod(node_hash, outer_blocks)
        ),
        partners=when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks),
    )
    return tiles.select(*TILE_KEYS, "block", "node", "component", "marks")


def _find_candidate_groups(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Within each tile, group nodes connected across components by similar signatures.

    The group id is a hash of its members, so a group found in several buckets is verified once.
    """

    def find_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *TILE_KEYS):
            node_ids = batch["node"].to_numpy()
            components = batch["component"].to_numpy()
            signatures = flatten_bytes(batch["marks"])[0].reshape(len(node_ids), -1)
            labels = np.arange(len(node_ids))
            for left, right in iter_tile_slices(batch):
                is_candidate = (
                    _count_signature_matches(signatures[left], signatures[right])
                    >= similarity.least_agreement
                )
                a, b = np.nonzero(
                    is_candidate & (components[left, None] != components[right])
                )
                tile_labels = label_components(
                    right.stop - left.start, a, b + right.start - left.start
                )
                labels[left.start : right.stop] = left.start + tile_labels
            group_ids = np.zeros(len(node_ids), np.uint64)
            np.add.at(group_ids, labels, mix64(~node_ids.view(np.uint64)))
            groups = pa.record_batch(
                {"group": group_ids[labels].view(np.int64), "node": node_ids}
            )
            yield groups.filter(np.bincount(labels)[labels] > 1)

    candidates = map_batches(tiles, find_candidates, "group long, node long")
    return candidates.distinct().withColumn("turn", lit(0))


def _count_signature_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching signature bytes for every pair of rows from ``left`` and ``right``."""
    match_masks = (
        left[start : start + 32, None] == right for start in range(0, len(left), 32)
    )
    return np.concatenate([mask.sum(axis=2, dtype=np.uint16) for mask in match_masks])


def _verify_groups(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate groups by exact Jaccard similarity and return the resulting edges.

    Each edge links a member ``a`` to the first member ``b`` of its connected component within the
    group. Members are ordered by ``turn``, then by id.
    """

    def verify(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "group"):
            starts, _ = find_runs(batch["group"].to_numpy())
            bounds = np.append(starts, len(batch))
            for chunk in chunk_by_size(
                np.add.reduceat(byte_lengths(batch["text"]), starts), _CHUNK_BYTES
            ):
                yield _find_spanning_edges(
                    batch[bounds[chunk.start] : bounds[chunk.stop]], similarity
                )

    grouped = groups.join(texts, "node").repartition("group")
    sorted_groups = grouped.sortWithinPartitions("group", "turn", "node")
    return map_batches(sorted_groups, verify, "a long, b long")


def _find_spanning_edges(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    unit_shingles = build_shingle_sets(
        batch["text"], similarity.words, similarity.weighted
    ).units()
    node_ids = batch["node"].to_numpy()
    sizes = np.bincount(unit_shingles.owner)
    offsets = counts_to_offsets(sizes)
    roots = node_ids.copy()
    for group in iter_group_slices(batch, "group"):
        elements = unit_shingles.element[offsets[group.start] : offsets[group.stop]]
        adjacency = jaccard_matrix(elements, sizes[group]) >= similarity.threshold
        roots[group] = node_ids[group][
            label_components(len(adjacency), *np.nonzero(adjacency))
        ]
    return pa.record_batch({"a": node_ids, "b": roots}).filter(node_ids != roots)


def _count_blocks(load: Column, block_load: int) -> Column:
    return ceil(load / block_load)
