"""Test segmentation sampling against exhaustive enumeration and SentencePiece round trips."""

import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from envspark.llm.jobs import sampled_segmentations
from envspark.llm.piece_model import PieceModel
from envspark.llm.segmentation import decode_pieces, sample_segmentations
from tests.builders import create_df
from tests.compare import collect_sorted
from tests.llm.prose import generate_text

SCORES = {
    " ": -2.5,
    "a": -1.5,
    "b": -2.0,
    "ab": -2.8,
    "ba": -3.9,
    " a": -3.1,
    "aba": -4.4,
}
TINY_MODEL = PieceModel(
    (*(piece.encode() for piece in SCORES), *(bytes([byte]) for byte in range(256))),
    (*SCORES.values(), *[-9.0] * 256),
    tuple(range(len(SCORES), len(SCORES) + 256)),
    leading_space=False,
)


def all_segmentations(text: str, alpha: float) -> dict[tuple[int, ...], float]:
    def compute_weights(suffix: str) -> dict[tuple[int, ...], float]:
        return {
            (piece_id, *tail): math.exp(alpha * score) * weight
            for piece_id, (piece, score) in enumerate(SCORES.items())
            if suffix.startswith(piece)
            for tail, weight in compute_weights(suffix[len(piece) :]).items()
        } or {(): 1}

    weights = compute_weights(text)
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / "piece_bpe_32k.model")


def test_sample_size_above_population_returns_each_segmentation_once(documents):
    probs = all_segmentations("abab aba", 0.7)
    rows = sample_segmentations(
        documents([(1, "abab aba")]), TINY_MODEL, 100, 0.7
    ).collect()
    assert len(rows) == len(probs) > 20
    assert {tuple(row.ids): math.exp(row.log_chance) for row in rows} == pytest.approx(
        probs
    )
    assert [row.log_inclusion for row in rows] == pytest.approx([0] * len(rows))


def test_samples_without_replacement_with_unbiased_inclusion_scores(documents):
    probs = all_segmentations("aba ab", 1)
    num_docs = 12_000
    df = documents((doc_id, "aba ab") for doc_id in range(num_docs))
    frequencies, estimates = Counter(), Counter()
    for row in sample_segmentations(df, TINY_MODEL, 3, 1).toArrow().to_pylist():
        frequencies[row["sample"], tuple(row["ids"])] += 1 / num_docs
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_chance"] - row["log_inclusion"]) / num_docs
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in probs.items() if other != ids
        )
        actual = (frequencies[0, ids], frequencies[1, ids], estimates[ids])
        assert actual == pytest.approx((prob, second_draw_prob, prob), abs=0.012)


def test_edge_cases_round_trip_and_are_deterministic_per_key_and_seed(
    documents, model_file
):
    model = PieceModel.read(model_file)
    processor = SentencePieceProcessor(model_file=model_file)
    texts = [
        None,
        "",
        " ",
        "  two  spaces \n\ttab ",
        "▁ <s> <0x41> 🜁 日本\0",
        "a" * 3000,
    ]
    texts.append(generate_text(9000, 1))
    rows = [*enumerate(texts), (None, "no key"), (7, texts[6])]
    df = documents(rows, "seed", "sample", "ids")
    sampled_df = sample_segmentations(df.coalesce(1), model)
    for row in sampled_df.withColumn("text", decode_pieces("ids", model)).collect():
        assert row.decodes
        assert row.text == processor.decode(row.ids) == (dict(rows)[row.doc_id] or "")

    samples = collect_sorted(sampled_df)
    assert samples == collect_sorted(sample_segmentations(df.repartition(5), model))
    assert samples != collect_sorted(sample_segmentations(df, model, seed=1))
    assert len({tuple(ids) for doc_id, _, ids, *_ in samples if doc_id in (6, 7)}) == 6
    assert [row for row in samples if row[0] == 0] == [(0, 0, [], 0, 0, True)]
    assert sample_segmentations(documents([]), model).isEmpty()


def test_decoding_handles_sentencepiece_output_and_invalid_ids(spark, model_file):
    ids = SentencePieceProcessor(model_file=model_file).encode("Hello, wörld")
    id_lists = [[1, *ids, 2], None, [], [None, -1, 10**6], [3 + 0xFF]]
    df = create_df(spark, [(id_list,) for id_list in id_lists], "ids array<int>")
    decoded = df.select(decode_pieces("ids", PieceModel.read(model_file))).collect()
    assert [text for (text,) in decoded] == ["Hello, wörld", "", "", "", "�"]


def test_job_segmentations_are_distinct_and_round_trip(
    spark, sample_dir, sample_texts, model_file
):
    result = sampled_segmentations(spark, sample_dir).toArrow().to_pydict()
    decoded = SentencePieceProcessor(model_file=model_file).decode(result["ids"])
    assert decoded == [sample_texts[doc_id] for doc_id in result["doc_id"]]
    distinct = set(zip(result["doc_id"], map(tuple, result["ids"]), strict=True))
    assert len(distinct) == len(decoded) > 2.95 * len(sample_texts)
