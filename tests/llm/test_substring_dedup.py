"""Test BWT merging against a full suffix sort, and spans against a sliding-window reference."""

import hashlib
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from envspark.llm import burrows_wheeler
from envspark.llm.jobs import repeated_passages
from envspark.llm.substring_dedup import drop_repeated_passages, with_repeated_spans
from tests.compare import collect_sorted
from tests.llm.prose import replace_words, generate_text


def reference_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        spans = spans_by_doc.setdefault(doc_id, [])
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window))
            seen.add(substring)
    return spans_by_doc


def collect_repeated_spans(
    df, window: int, **options
) -> dict[int, list[tuple[int, int]]]:
    rows = with_repeated_spans(df, window, **options).collect()
    return {row.doc_id: list(map(tuple, row.repeated_spans)) for row in rows}


@pytest.mark.parametrize("depth", [1, 6, 8, 100])
def test_bwt_merge_returns_suffix_order_and_lcp_array(depth):
    rng = Random(depth)
    shards = [bytes(rng.choices(b"\0ab\xff", k=size)) for size in (1, 40, 300)]
    shards += [b"abab" * 9, shards[2][50:250], b"a" * 20]
    prefixes, transforms = [], []
    for shard in shards:
        symbols, suffixes = burrows_wheeler.transform(np.frombuffer(shard, np.uint8))
        rotations = [shard[start:] + shard[:start] for start in suffixes]
        assert rotations == sorted(rotations)
        assert symbols.tolist() == [rotation[-1] for rotation in rotations]
        prefixes += [(rotation * depth)[:depth] for rotation in rotations]
        transforms.append(symbols)

    merged = burrows_wheeler.merge(transforms, depth)
    interleave = merged.interleave
    lcp = merged.common_prefixes(merged.interleave)
    assert sorted(interleave) == list(range(len(prefixes)))
    assert [prefixes[row] for row in interleave] == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(prefixes))),
    ]


@pytest.mark.parametrize("crowd", [2, 8192])
def test_detects_duplicates_shared_passages_and_periodic_text(
    documents, many_tasks, small_batches, crowd
):
    passage = generate_text(60, 1)
    ascii_text = "x" + generate_text(60, 2).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(30, 10 + n)} {passage[n:]} {generate_text(30, 50 + n)}"
            for n in range(20)
        ),
        *(replace_words(generate_text(300, 3), 4, n) for n in range(8)),
        *[passage] * 20,
        *[None, "", "a" * 99, "b" * 100, "c" * 101, "d" * 5000, "日本語" * 200],
        *[ascii_text[:99], ascii_text[:99], ascii_text[100:200], ascii_text[100:200]],
        f"{generate_text(30_000, 4)} {generate_text(50, 4)}",
    ]
    Random(1).shuffle(texts)
    df = documents(enumerate(texts)).repartition(3)
    assert collect_repeated_spans(df, 100, crowd=crowd) == reference_spans(
        dict(enumerate(texts)), 100
    )


@pytest.mark.parametrize("window", [1, 12])
def test_detects_dense_overlapping_repeats(documents, window):
    rng = Random(window)
    texts = {n - 5: "".join(rng.choices("ab", k=rng.randrange(150))) for n in range(40)}
    assert collect_repeated_spans(documents(texts.items()), window) == reference_spans(
        texts, window
    )


def test_dropping_passages_preserves_schema_utf8_boundaries_and_unaffected_rows(
    documents,
):
    rows = [
        (1, "ä12345ö"),
        (1, "ä12345ö"),
        (2, "xĤ12345üy"),
        (3, "12345"),
        (4, None),
        (5, ""),
    ]
    df = documents([*rows, (None, "12345!")], "repeated_spans", "row", "key", "id")
    deduped_df = drop_repeated_passages(df, 5)
    assert deduped_df.dtypes == df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (None, "!"),
        *rows[:2],
        (2, "xy"),
        *rows[4:],
    ]
    assert drop_repeated_passages(documents([])).isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, spans in reference_spans(sample_texts, 100).items():
        deduped = bytearray(data := sample_texts[doc_id].encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduped), len(spans), digest)
        )
    assert collect_sorted(repeated_passages(spark, sample_dir)) == expected
