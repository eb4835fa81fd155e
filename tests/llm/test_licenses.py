"""Test license scanning against brute-force template matching."""

import re

import pytest

from envspark.llm import licenses
from envspark.llm.jobs import document_licenses
from envspark.llm.license_notices import NOTICES
from envspark.llm.licenses import BandingConfig, scan_licenses
from tests.compare import collect_sorted
from tests.llm.prose import replace_words, generate_text


def shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:], strict=False))


def test_detects_each_notice_at_every_alignment_without_false_matches(documents):
    notices = [(name, text) for name in NOTICES for text in NOTICES[name]]
    cases = [(*notice, shift) for notice in notices for shift in range(7)]
    texts = [
        f"{generate_text(31 * shift, doc_id)}\n{text.upper()} {generate_text(doc_id % 9, shift)}"
        for doc_id, (_, text, shift) in enumerate(cases)
    ]
    rows = scan_licenses(documents(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.licenses for row in rows] == [[name] for name, _, _ in cases]
    assert [row.matches[0].first_word for row in rows] == [
        31 * shift for *_, shift in cases
    ]
    assert {row.matches[0].containment for row in rows} == {1}


def test_edited_notices_match_by_exact_containment(documents):
    template = generate_text(100, 1)
    texts = [
        f"{generate_text(50, 2)} {replace_words(template, edits, edits)}"
        for edits in range(16)
    ]
    containments = [
        len(shingles(template) & shingles(text)) / len(shingles(template))
        for text in texts
    ]
    result_df = scan_licenses(documents(enumerate(texts)), {"own": [template]})
    expected = [
        (doc_id, [score] * (score >= 0.8)) for doc_id, score in enumerate(containments)
    ]
    assert collect_sorted(result_df, "doc_id", "matches.containment") == expected
    assert min(containments) < 0.8


def test_handles_edge_cases_and_multiple_template_sets(documents, monkeypatch):
    monkeypatch.setattr(licenses, "_INDEXED_WORDS", 300)
    rows = [
        *[(None, "CC0 1.0 Universal"), (1, None), (2, ""), (3, "MIT License")],
        *[
            (4, "Under the MIT license."),
            (4, "Under the MIT license."),
            (4, "CC BY 4.0"),
        ],
        (5, f"{generate_text(50_000, 1)} CC BY-NC 4.0, but photos CC BY 4.0"),
    ]
    result_df = scan_licenses(documents(rows, "words", "start", "key", "license"))
    assert collect_sorted(result_df, "doc_id", "licenses") == [
        *[(None, ["CC0-1.0"]), (1, []), (2, []), (3, [])],
        *[(4, ["CC-BY-4.0", "MIT"]), (5, ["CC-BY-4.0", "CC-BY-NC-4.0"])],
    ]
    assert scan_licenses(documents([])).isEmpty()
    with pytest.raises(ValueError, match="short"):
        scan_licenses(documents([]), {"short": ["two words"]})


@pytest.mark.parametrize(
    "banding", [BandingConfig(), BandingConfig(window=4, stride=2, band_size=2)]
)
def test_band_count_is_minimal_for_target_miss_rate(banding):
    band_miss_prob = 1 - (1 / banding.window) ** banding.band_size
    assert (
        band_miss_prob**banding.bands
        <= banding.miss
        < band_miss_prob ** (banding.bands - 1)
    )


def test_job_matches_reference_without_python_udfs(
    spark, sample_dir, sample_texts, capsys
):
    templates = [(name, shingles(text)) for name in NOTICES for text in NOTICES[name]]
    expected = [
        (
            doc_id,
            sorted(
                {
                    name
                    for name, template_shingles in templates
                    if template_shingles <= doc_shingles
                }
            ),
        )
        for doc_id, doc_shingles in sorted(
            (n, shingles(text)) for n, text in sample_texts.items()
        )
    ]
    result_df = document_licenses(spark, sample_dir)
    assert collect_sorted(result_df, "doc_id", "licenses") == expected
    assert any(names for _, names in expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
