"""Tests for spherical cap filters and embedding deduplication against brute-force references."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from envspark.llm.cap_filters import CapFilters
from envspark.llm.embedding_dedup import find_near_duplicate_vectors
from envspark.llm.jobs import embedding_duplicates
from tests.builders import NAN, create_df
from tests.compare import collect_sorted
from tests.llm.graphs import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(ids, vectors, labels) -> list[tuple]:
    ids = np.array(ids)
    labels = np.array(labels)
    vectors = l2_normalize(np.array(vectors, float))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sorted(
        (n, degree, component_ids[n], component_ids[n] == n) for n, degree in degrees
    )


def test_list_decoding_matches_brute_force_threshold_search():
    filters = CapFilters(codes=2, words=12, passes=20)
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((40, 64)))
    expected = []
    for code in range(filters.codes):
        a, b, c = filters.block_scores(vectors, code)
        dot_products = (
            a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
        ).reshape(40, -1)
        expected += [
            (row, 2 * n + code)
            for row, n in np.argwhere(dot_products >= filters.height(64))
        ]
    assert sorted(zip(*filters.decode(vectors), strict=True)) == sorted(expected)
    assert len(expected) == pytest.approx(40 * 2 * 20, rel=0.25)


@pytest.mark.parametrize(
    ("dimensions", "group", "cosine"),
    [
        (3, 0, 0.93),
        (64, 1000, 0.93),
        (300, 1000, 0.93),
        (64, 10**8, 0.93),
        (64, 1000, 0.85),
    ],
)
def test_pairs_at_threshold_collide_and_orthogonal_pairs_rarely_do(
    dimensions, group, cosine
):
    rng = np.random.default_rng(2)
    filters = CapFilters.sized_for(group, cosine, 0.002)
    vectors, noise = (
        l2_normalize(rng.standard_normal((1000, dimensions))) for _ in range(2)
    )
    orthogonal = l2_normalize(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )

    def collision_rate(other_vectors: np.ndarray) -> float:
        left_hits, right_hits = (
            set(zip(*filters.decode(v), strict=True)) for v in (vectors, other_vectors)
        )
        return len({row for row, _ in left_hits & right_hits}) / 1000

    assert collision_rate(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal) > 0.99
    assert collision_rate(orthogonal) < 0.01


def test_filters_sized_for_larger_groups_reduce_random_collisions():
    vectors = l2_normalize(np.random.default_rng(4).standard_normal((2000, 64)))

    def count_collisions(group_size: int) -> int:
        _, filter_ids = CapFilters.sized_for(group_size, 0.93, 0.002).decode(vectors)
        return len(filter_ids) - len(np.unique(filter_ids))

    assert count_collisions(1000) > 50 * max(count_collisions(10**8), 1)


@pytest.mark.parametrize(("cosine", "miss"), [(0, 0.01), (1.5, 0.01), (0.9, 0)])
def test_rejects_infeasible_filter_settings(cosine, miss):
    with pytest.raises(ValueError):
        CapFilters.sized_for(1000, cosine, miss)


def test_lower_threshold_finds_less_similar_pairs(spark):
    planes = np.linalg.qr(np.random.default_rng(5).standard_normal((200, 64, 2)))[0]
    vectors = np.vstack([planes @ [1, 0], planes @ [0.8, 0.6]])
    df = create_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    assert (
        find_near_duplicate_vectors(df, 0.799).filter("n_links = 1").count()
        >= 0.98 * 400
    )


def test_deduplicates_clusters_chains_and_exact_duplicates_across_blocks(
    spark, small_batches
):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((6, 64))
    clusters = np.repeat(centroids, 25, axis=0) + 0.2 * rng.standard_normal((150, 64))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = np.vstack(
        [clusters, chain, [clusters[0]] * 90, rng.standard_normal((30, 64))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = [int(100 < row < 150 and row % 2) for row in range(len(vectors))]

    df = create_df(spark, list(zip(ids, vectors.tolist(), labels, strict=True)), SCHEMA)
    filters = CapFilters(passes=8)
    result_df = find_near_duplicate_vectors(
        df, group_column="label", filters=filters, block_rows=8
    )
    assert collect_sorted(result_df) == brute_force_dedup(ids, vectors, labels)


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, NAN], [1, float("inf")]]
    rows = [
        *((10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)),
        *[
            (1, [3, 4], 1),
            (1, [3, 4], 1),
            (1, None, 1),
            (2, [3e300, 4e300], 1),
            (None, [3, 4], 1),
        ],
        *[(3, [3, 4, 0], 1), (4, [3, 4], None), (5, [3, 4], None)],
    ]
    df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS node", "0 AS kept"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, *range(10, 22))]
    expected = [(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), *singletons]
    assert (
        collect_sorted(find_near_duplicate_vectors(df, group_column="label"))
        == expected
    )
    assert find_near_duplicate_vectors(create_df(spark, [], SCHEMA)).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(table["vec_id"], table["embedding"], table["label"])
    assert collect_sorted(embedding_duplicates(spark, sample_dir)) == expected
