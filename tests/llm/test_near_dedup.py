"""Test MinHash estimates against exact Jaccard similarity, and clusters against brute force."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from envspark.llm.arrays import mix64
from envspark.llm.dart_minhash import compute_dart_signatures
from envspark.llm.jobs import document_duplicates
from envspark.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from envspark.llm.shingles import WeightedSets
from tests.compare import collect_sorted
from tests.llm.graphs import reference_connected_components
from tests.llm.prose import replace_words, generate_text


def brute_force_dedup(
    texts: dict[int, str], weighted: bool = True
) -> list[tuple[int, int, bool]]:
    counts, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.sub(r"[^\w\s]|_", "", text.lower()).split() or text.split()
        shingles = [
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        ]
        counts[doc_id] = Counter(shingles if weighted else set(shingles))
        for shingle in counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if (counts[a] & counts[b]).total() / (counts[a] | counts[b]).total() >= 0.8
    ]
    return sorted(
        (n, min_id, n == min_id)
        for n, min_id in reference_connected_components(texts, edges).items()
    )


@pytest.mark.parametrize("elements", [3, 400, 20_000])
def test_signature_match_rate_estimates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).exponential(2, (2, elements))
    element_hashes = np.tile(mix64(np.arange(elements, dtype=np.uint64)), 2)
    sets = WeightedSets(2, np.repeat([0, 1], elements), element_hashes, weights.ravel())
    first, second = compute_dart_signatures(sets, 4000)
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(jaccard, abs=0.03)

    single_set = WeightedSets(1, *(column[:elements] for column in sets[1:]))
    assert compute_dart_signatures(single_set, 4000).tolist() == [first.tolist()]


@pytest.mark.parametrize("weighted", [True, False])
def test_clusters_skewed_groups_chains_and_borderline_pairs(
    documents, small_batches, weighted
):
    words = generate_text(600, 1).split()
    texts = [
        *[generate_text(80, 2)] * 100,
        *(replace_words(generate_text(200, 3), 1 + n % 7, n) for n in range(80)),
        *(replace_words(generate_text(120, 4), 1 + n % 2, n) for n in range(40)),
        *(" ".join(words[start : start + 150]) for start in range(0, 400, 15)),
        *(f"{generate_text(100, 5)} {generate_text(20, 100 + n)}" for n in range(40)),
        *(f"{generate_text(10, 6)} " * repeats for repeats in (5, 50)),
        *(" ".join(generate_text(104, 7).split()[:length]) for length in (104, 84, 67)),
    ]
    Random(1).shuffle(texts)
    df = documents(enumerate(texts))
    config = SimilarityConfig(weighted=weighted)
    clusters_df = cluster_near_duplicates(df, config, block_load=20_000)
    assert collect_sorted(clusters_df) == brute_force_dedup(
        dict(enumerate(texts)), weighted
    )


def test_lower_threshold_clusters_less_similar_documents(documents):
    originals = [generate_text(104, seed) for seed in range(40)]
    truncated = [" ".join(text.split()[:56]) for text in originals]
    clusters_df = cluster_near_duplicates(
        documents(enumerate(originals + truncated)), SimilarityConfig(0.5)
    )
    assert collect_sorted(clusters_df) == [(n, n % 40, n < 40) for n in range(80)]


def test_band_count_is_derived_from_threshold():
    assert [SimilarityConfig(threshold).bands for threshold in (0.5, 0.8, 1)] == [
        312,
        25,
        1,
    ]
    with pytest.raises(ValueError):
        SimilarityConfig(0)


def test_deduplication_handles_edge_cases(documents):
    long_text = generate_text(150_000, 1)
    expected = [
        (None, "a b"),
        (None, "c"),
        (1, None),
        (4, "a b"),
        (6, "b a"),
        (7, long_text),
    ]
    expected += [(9, "p"), (9, "q"), (11, "###"), (12, "- -")]
    duplicates = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, "A,\t- B"),
        (8, replace_words(long_text, 50, 1)),
        (10, "q"),
    ]
    df = documents(
        expected + duplicates, "node", "kept", "class_id", "bucket", "meta.url"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == expected
    assert cluster_near_duplicates(documents([])).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_sorted(document_duplicates(spark, sample_dir)) == brute_force_dedup(
        sample_texts
    )
