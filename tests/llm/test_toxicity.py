"""Test the toxicity classifier on held-out labels and edge cases. Toxic texts are synthetic."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from envspark.llm.jobs import is_held_out, toxicity_scores
from envspark.llm.toxicity import ToxicityModel, fit_toxicity
from tests.builders import create_df
from tests.llm.prose import generate_text

LABELS_SCHEMA = "doc_id long, toxic int"
EXAMPLES = [
    (n, generate_text(30, n) + " you blockhead" * (n % 4 == 0)) for n in range(200)
]
EXAMPLE_LABELS = [(n, int(n % 4 == 0)) for n in range(200)]


def scores(model: ToxicityModel, df) -> list[float]:
    return [row[0] for row in df.select(model.score("text")).collect()]


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_data):
    data_dir = sample_data("sf0.1")
    scored = toxicity_scores(spark, data_dir).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert true_positives / held_out.predicted.sum() > 0.85
    assert true_positives / held_out.toxic.sum() > 0.7


def test_held_out_labels_do_not_leak_into_training(spark, documents, tmp_path):
    labels_df = create_df(spark, EXAMPLE_LABELS, LABELS_SCHEMA)
    results = []
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    for name, df in {
        "true": labels_df,
        "flipped": labels_df.withColumn("toxic", flipped),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        documents(EXAMPLES).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        scored_df = toxicity_scores(spark, f"{tmp_path}/{name}").orderBy("doc_id")
        results.append([row.score for row in scored_df.collect()])
    assert results[0] == pytest.approx(results[1])


def test_model_handles_edge_cases_long_texts_and_save_load(spark, documents, out):
    rows = [*EXAMPLES, *EXAMPLES[:9], (None, "x"), (300, None), (301, "y"), (302, "z")]
    labels_df = create_df(
        spark,
        [*EXAMPLE_LABELS, (0, 0), (None, 1), (300, 0), (301, None), (302, 7)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(documents(rows, "label", "features", "toxic", "id"), labels_df)

    clean_text = "ka " * 200_000
    texts = [None, "", clean_text, f"{clean_text}You BLOCKHEAD", "you block", "head"]
    test_df = documents(enumerate(texts))
    null_score, empty_score, clean_score, toxic_score, *_ = original_scores = scores(
        model, test_df.coalesce(1)
    )
    assert null_score == empty_score < 0.3 and clean_score < 0.3 < toxic_score
    model.save(spark, out)
    assert scores(ToxicityModel.load(spark, out), test_df) == original_scores
    assert scores(model, documents([])) == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, documents, labels, score):
    df = documents(EXAMPLES[:3])
    model = fit_toxicity(df, create_df(spark, labels, LABELS_SCHEMA))
    assert scores(model, df) == pytest.approx([score] * 3, abs=0.01)
