"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
All stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from envspark.llm.jobs import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    train_toxicity_model,
    tokenize_word_bpe,
)
from envspark.llm.near_dedup import drop_near_duplicates
from envspark.llm.packing import assign_to_sequences
from envspark.llm.substring_dedup import drop_repeated_passages
from envspark.workspace import write_scratch_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Nothing is dropped if there are no toxic labels."""
    return docs.filter(
        train_toxicity_model(docs, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group.

    Texts with no words are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 100 bytes or more, and drop documents with no other content."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and sequence position."""
    return assign_to_sequences(tokenize_word_bpe(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
