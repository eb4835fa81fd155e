"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

The method is from Wang and Manning, "Baselines and Bigrams" (2012). N-gram counts are binarized
and not normalized by text length, so a toxic term contributes as much to the score of a long text
as to that of a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, log, xxhash64
from pyspark.sql.types import DoubleType, StructType

from envspark.llm.arrays import SPLITMIX_GAMMA, counts_to_offsets, run_start_mask
from envspark.llm.batches import (
    Batches,
    map_batches,
    to_python_list,
    make_text_udf,
    text_or_empty,
    chunk_text_batches,
)
from envspark.workspace import temporary_table

NGRAM_LENGTHS = (3, 4, 5)

_HASH_BITS = 22
_CHUNK_BYTES = 1 << 17
_SMOOTHING = 1.0

# Chi-squared critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True)
class NgramFeatures:
    """The hashes of the selected n-grams and the log-count ratios used to scale them."""

    hashes: np.ndarray
    ratios: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row and feature indices of the features present, sorted by row, then feature."""
        return _extract_distinct_ngrams(texts, self._numbers)

    @cached_property
    def _numbers(self) -> np.ndarray:
        hash_to_index = np.full(
            1 << _HASH_BITS, -1, np.min_scalar_type(-len(self.hashes) - 1)
        )
        hash_to_index[self.hashes] = np.arange(len(self.hashes))
        return hash_to_index


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by the number of features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            row_idx, feature_idx = model.features.find(texts)
            contributions = (model.features.ratios * model.weights)[feature_idx]
            margin = np.bincount(row_idx, contributions, len(texts)) + model.intercept
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        return make_text_udf(predict_toxicity, "double", _CHUNK_BYTES)(
            text_or_empty(text)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        columns = {"hashes": self.features.hashes, "ratios": self.features.ratios}
        columns |= {"weights": self.weights, "intercept": self.intercept}
        table = pa.table({name: [values] for name, values in columns.items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the model saved at ``path``."""
        row = spark.read.parquet(path).first()
        features = NgramFeatures(np.array(row.hashes, np.int64), np.array(row.ratios))
        return cls(features, np.array(row.weights), row.intercept)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 50_000,
    max_features: int = 4096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train a toxicity classifier on the documents whose id is labelled 0 or 1.

    The model is fitted on at most ``max_examples`` labelled ids, sampled by hash, using the top
    ``max_features`` significant n-grams by chi-squared score. ``penalty`` is the L2 regularization
    strength relative to the summed loss.

    Null ids and other label values are ignored, and an id with several labels takes the maximum.
    Null text is treated as empty, and rows are deduplicated. Unless both classes are present, the
    model predicts a constant: near 1 if there are only toxic examples, otherwise near 0. If no
    n-gram is significant, it predicts the fraction of toxic examples.
    """
    sampled_labels = (
        labels.select(id_column, col(label_column).cast("double"))
        .toDF("id", "label")
        .filter(isnotnull("id") & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    with temporary_table(
        texts.join(broadcast(sampled_labels), "id").distinct().drop("id")
    ) as train_df:
        class_counts = dict(train_df.groupBy("label").count().collect())
        n_clean = class_counts.get(0, 0)
        n_toxic = class_counts.get(1, 0)
        features = NgramFeatures(np.empty(0, np.int64), np.empty(0))
        if n_clean and n_toxic:
            features = _select_features(
                _count_ngrams_by_label(train_df), n_clean, n_toxic, max_features
            )
        if not len(features.hashes):
            prior_odds = (n_toxic + 1e-6) / (n_clean + 1e-3)
            return ToxicityModel(features, np.empty(0), float(np.log(prior_odds)))
        estimator = LogisticRegression(
            regParam=penalty / (n_clean + n_toxic),
            standardization=False,
            maxIter=60,
            tol=1e-4,
        )
        model = estimator.fit(_vectorize_examples(train_df, features))
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def _count_ngrams_by_label(train_df: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each n-gram ``hash``."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << _HASH_BITS, 2), np.int32)
        for batch in chunk_text_batches(batches, "text", _CHUNK_BYTES):
            row_idx, ngram_hashes = _extract_distinct_ngrams(batch["text"])
            labels = batch["label"].to_numpy().astype(np.int64)
            np.add.at(counts.ravel(), 2 * ngram_hashes + labels[row_idx], np.int32(1))
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {"hash": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    partial_counts = map_batches(
        train_df, count_partition, "hash long, clean int, toxic int"
    )
    return partial_counts.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )


def _select_features(
    counts: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> NgramFeatures:
    """Select the top significant n-grams by chi-squared, with their smoothed log-count ratios."""
    doc_freq = col("clean") + col("toxic")
    rate_diff = col("toxic") / n_toxic - col("clean") / n_clean
    chi2 = (
        rate_diff
        * rate_diff
        * n_clean
        * n_toxic
        * (n_clean + n_toxic)
        / doc_freq
        / (n_clean + n_toxic + 1 - doc_freq)
    )
    # Smooth both rates equally so that rare n-grams are not biased towards either class.
    smoothing = 2 * _SMOOTHING / (n_clean + n_toxic)
    log_ratio = log(
        (col("toxic") / n_toxic + smoothing) / (col("clean") / n_clean + smoothing)
    )
    top_ngrams = (
        counts.filter(chi2 >= _CHI_SQUARED_THRESHOLD)
        .orderBy(chi2.desc(), "hash")
        .limit(max_features)
    )
    hashes, ratios = top_ngrams.select("hash", log_ratio).toArrow().columns
    return NgramFeatures(hashes.to_numpy(), ratios.to_numpy())


def _vectorize_examples(train_df: DataFrame, features: NgramFeatures) -> DataFrame:
    """Convert each example to a ``label`` and a sparse vector of scaled ``features``."""
    broadcast_features = train_df.sparkSession.sparkContext.broadcast(features)

    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        ratios = broadcast_features.value.ratios
        for batch in chunk_text_batches(batches, "text", _CHUNK_BYTES):
            row_idx, feature_idx = broadcast_features.value.find(batch["text"])
            offsets = counts_to_offsets(np.bincount(row_idx, minlength=len(batch)))
            vector_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(ratios), np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, feature_idx.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, ratios[feature_idx]),
            }
            vectors = pa.record_batch(vector_fields).to_struct_array()
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    return map_batches(train_df, vectorize, schema)


def _extract_distinct_ngrams(
    texts: pa.Array, hash_to_index: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, n-gram hash) pairs as two parallel arrays.

    If ``hash_to_index`` is given, return feature indices instead and drop hashes that map to -1.
    """
    padded = [f" {text} " for text in to_python_list(pc.utf8_lower(texts))]
    offsets = counts_to_offsets([len(text) for text in padded])
    # Treat line breaks, tabs and other control characters as spaces.
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )
    unique_keys = np.empty(0, np.int64)
    for start in range(0, len(code_points), 2 * _CHUNK_BYTES):
        chunk = code_points[start : start + 2 * _CHUNK_BYTES + max(NGRAM_LENGTHS) - 1]
        row_idx = np.repeat(
            np.arange(len(padded)), np.diff(np.clip(offsets - start, 0, len(chunk)))
        )
        hashes = chunk * SPLITMIX_GAMMA
        keys = [unique_keys]
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] + chunk[length - 1 :]) * SPLITMIX_GAMMA
            if length in NGRAM_LENGTHS:
                ngram_ids = (hashes >> 64 - _HASH_BITS).view(np.int64)
                ngram_ids = (
                    ngram_ids if hash_to_index is None else hash_to_index[ngram_ids]
                )
                valid_idx = np.flatnonzero(
                    (ngram_ids >= 0)
                    & (row_idx[: len(ngram_ids)] == row_idx[length - 1 :])
                )
                keys.append(row_idx[valid_idx] << _HASH_BITS | ngram_ids[valid_idx])
        unique_keys = np.sort(np.concatenate(keys))
        unique_keys = unique_keys[run_start_mask(unique_keys)]
    return unique_keys >> _HASH_BITS, unique_keys & (1 << _HASH_BITS) - 1
