"""Test fingerprints and distances against reference implementations and on edited text."""

import math
import zlib
from random import Random

from envspark.llm.fingerprints import (
    MAX_DIFFERENCE,
    MULTIPLIERS,
    TRIPLETS,
    difference,
    fingerprint,
    fingerprint_similarity,
)
from envspark.llm.jobs import document_fingerprints
from tests.builders import create_df
from tests.llm.prose import replace_words, generate_text


def plain_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    for start in range(len(data) - 4):
        for offsets, multiplier in zip(TRIPLETS, MULTIPLIERS.tolist(), strict=True):
            triplet = sum(data[start + offset] << 8 * offset for offset in offsets)
            counts[triplet * multiplier % 2**64 >> 56] += 1
    q1, q2, q3 = (sorted(counts)[index] for index in (63, 127, 191))
    levels = "".join(str((n > q1) + (n > q2) + (n > q3)) for n in counts)
    ratios = [255 * quartile // max(q3, 1) for quartile in (q1, q2)]
    header = bytes([zlib.crc32(data) % 256, int(4 * math.log2(len(data) + 1)), *ratios])
    return f"{header.hex()}{int(levels, 4):0128x}"


def reference_distance(left: bytes, right: bytes) -> int:
    checksum_diff, length_diff, *ratio_diffs = (
        abs(a - b) for a, b in zip(left[:4], right[:4], strict=True)
    )
    distance = (
        min(checksum_diff, 1)
        + min(12 * length_diff, 96)
        + sum(min(diff // 4, 16) for diff in ratio_diffs)
    )
    for a, b in zip(left[4:], right[4:], strict=True):
        distance += sum(
            (0, 1, 2, 6)[abs((a >> bit) % 4 - (b >> bit) % 4)] for bit in (0, 2, 4, 6)
        )
    return distance


def test_fingerprint_matches_reference_on_edge_cases_and_long_texts(documents):
    texts = [
        None,
        "",
        "a",
        "abcd",
        "abcde",
        "",
        "\0" * 50,
        "日本語",
        generate_text(9000, 1),
        "",
        "x" * 70,
    ]
    texts += [generate_text(300, seed % 20) for seed in range(25)]
    df = documents(enumerate(texts), "fingerprint").coalesce(1)
    digests = [digest for (digest,) in df.select(fingerprint("text")).collect()]
    assert digests == list(map(plain_digest, texts))
    assert documents([]).select(fingerprint("text")).collect() == []


def test_difference_matches_reference_and_bounds(spark):
    rng = Random(1)
    pairs = [(rng.randbytes(68), rng.randbytes(68)) for _ in range(50)]
    rows = [
        *((a.hex(), b.hex()) for a, b in pairs),
        ("00" * 68, "ff" * 68),
        ("a7" * 68,) * 2,
    ]
    df = create_df(spark, [*rows, (None, "00" * 68)], "a string, b string")
    expected = [*(reference_distance(*pair) for pair in pairs), MAX_DIFFERENCE, 0, None]
    assert [row[0] for row in df.select(difference("a", "b")).collect()] == expected


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(600, 1)
    rows = [(text, replace_words(text, edits, 1)) for edits in (0, 3, 30, 150, 600)]
    digests_df = create_df(spark, rows, "a string, b string").select(
        fingerprint("a"), fingerprint("b")
    )
    similarities = [
        row[0]
        for row in digests_df.toDF("a", "b")
        .select(fingerprint_similarity("a", "b"))
        .collect()
    ]
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.97


def test_job_assigns_unique_fingerprint_per_distinct_text(
    spark, sample_dir, sample_texts
):
    digests = dict(document_fingerprints(spark, sample_dir).collect())
    pairs = {(text, digests[doc_id]) for doc_id, text in sample_texts.items()}
    assert len(pairs) == len(set(sample_texts.values())) == len(set(digests.values()))
