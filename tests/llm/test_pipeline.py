"""Test that each stage applies its filter and keeps clean documents. Toxic texts are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from envspark.workspace import write_scratch_table
from tests.builders import create_df
from tests.llm.prose import replace_words, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def write_corpus(
    spark, data_dir, texts: dict[int, str | None], labels: list[tuple[int, int]]
) -> str:
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    create_df(spark, rows + rows[1:2], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_stages_remove_toxic_and_duplicate_content(spark, tmp_path, tokenizer_dir):
    passage = f"<{generate_text(60, 999)}>"
    clean = {n: generate_text(120, n) for n in range(160) if n % 4} | {
        200: None,
        201: f"first{passage}",
    }
    toxic = {n: f"{generate_text(120, n)} you blockhead" for n in range(0, 160, 4)}
    duplicates = {300: clean[1], 301: replace_words(clean[2], 1, 1)}
    substring_duplicates = {
        400: f"{generate_text(200, 400)}{passage}",
        401: clean[3][:300],
    }
    texts = dict(sorted((clean | toxic | duplicates | substring_duplicates).items()))
    data_dir = write_corpus(
        spark, tmp_path, texts, [(n, int(n in toxic)) for n in range(140)]
    )

    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    final_texts = clean | {400: generate_text(200, 400)}
    expected_by_stage = (
        clean | duplicates | substring_duplicates,
        clean | substring_duplicates,
        final_texts,
    )
    for (_, stage), expected in zip(filters, expected_by_stage, strict=True):
        docs_df = write_scratch_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert {row.doc_id: row.text for row in docs_df.collect()} == expected
        assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    pieces = pack(spark, docs_df, data_dir).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in pieces
    ) == [
        (doc_id, [*tokenizer.encode(text or "").ids, 1])
        for doc_id, text in sorted(final_texts.items())
    ]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).isEmpty()
