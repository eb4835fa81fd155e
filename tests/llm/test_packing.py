"""Test packing plans against lower bounds, and packed sequences against tokenizer output."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from envspark.llm.jobs import packed_pieces
from envspark.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from envspark.llm.packing_plan import (
    fit_repeats,
    generate_candidate_patterns,
    plan_packing,
    round_repeats,
)
from tests.builders import create_df
from tests.compare import collect_sorted
from tests.llm.prose import generate_text


def histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def count_packed_sequences(counts: np.ndarray) -> int:
    """Return the planned sequence count, asserting each piece is packed once within capacity."""
    plan = plan_packing(counts)
    packed_counts = np.zeros_like(counts)
    for parts, repeats, _ in plan:
        assert sum(length * count for length, count in parts) < len(counts)
        for length, count in parts:
            packed_counts[length] += count * repeats
    assert packed_counts.tolist() == counts.tolist()
    return sum(pattern.repeats for pattern in plan)


def test_fit_repeats_recovers_pattern_counts_from_histogram():
    patterns = np.array([[6, 4, 0], [4, 3, 3], [5, 5, 0], [7, 3, 0]])
    counts = histogram(10, {6: 50, 4: 70, 3: 45, 5: 20, 7: 5})
    assert fit_repeats(patterns, counts) == pytest.approx([50, 20, 10, 5], abs=0.01)


def test_finds_optimal_packing_where_greedy_fails():
    assert count_packed_sequences(histogram(10, {4: 1000, 3: 2000})) == 1000


@pytest.mark.parametrize("scale", [1, 10**6])
def test_fitted_patterns_pack_lognormal_lengths_with_little_padding(scale):
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 100_000).astype(int) % 4096 + 1
    counts = np.bincount(lengths, minlength=4097) * scale
    lower_bound = counts @ np.arange(4097) / 4096
    assert count_packed_sequences(counts) < 1.0005 * lower_bound
    patterns = generate_candidate_patterns(counts, 8, 8)
    fitted, _ = round_repeats(patterns, fit_repeats(patterns, counts), counts)
    assert sum(pattern.repeats for pattern in fitted) > 0.9 * lower_bound


@pytest.mark.parametrize(
    ("counts", "sequences"),
    [
        ({}, 0),
        ({1: 5000}, 50),
        ({100: 7}, 7),
        ({51: 9}, 9),
        ({34: 9}, 5),
        ({70: 3, 1: 91}, 4),
    ],
)
def test_packs_edge_case_histograms(counts, sequences):
    assert count_packed_sequences(histogram(100, counts)) == sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_packed_token_ids_match_tokenizer_output(
    documents, tokenizer_dir, name, by_word
):
    tokenizer_path = str(tokenizer_dir / f"{name}.json")
    edge_case_text = (
        "It's İ ΟΔΟΣ é ́a\tb\xa0c\x1cd\x0be\r\n日本語 <|endoftext|>x 12.5 " + "z" * 300
    )
    texts = [None, "", " \n", edge_case_text, ".,a.'s b,. ,c", generate_text(3000, 1)]
    texts += ["a " * 63, "a " * 64, *["a b"] * 60]
    rows = [*enumerate(texts), (3, edge_case_text), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]

    pieces_df = tokenize_and_split(
        documents(rows, "piece", "length"), tokenizer_path, 1, 64, by_word=by_word
    )
    actual = []
    for sequence in assemble_sequences(assign_to_sequences(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) <= 64
        parts = np.split(ids, np.cumsum(sequence.lengths)[:-1])
        actual += zip(
            sequence.documents, (part.tolist() for part in parts), strict=True
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_assignment_preserves_other_columns_and_rejects_invalid_lengths(spark):
    schema = "length int, slice string, row string, offset string"
    assigned_df = assign_to_sequences(
        create_df(spark, [(2, "a", "b", "c")] * 2, schema), 4
    )
    assert collect_sorted(assigned_df) == [(2, "a", "b", 0, 0), (2, "a", "b", 2, 0)]
    assert assign_to_sequences(create_df(spark, [], schema)).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        assign_to_sequences(
            create_df(spark, [(None,), (0,), (5,), (4,)], "length int"), 4
        )


def test_job_packs_sample_data_with_little_padding(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))

    rows = packed_pieces(spark, sample_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 4096
