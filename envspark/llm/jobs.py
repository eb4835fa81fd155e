"""Jobs that run each operator on the tables in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    reduce,
    sha1,
    sha2,
    size,
    substring_index,
    when,
)

from envspark.errors import ConfigurationError
from envspark.functions.expressions import with_optimizer_barrier, null_as_false
from envspark.llm.embedding_dedup import find_near_duplicate_vectors
from envspark.llm.fingerprints import fingerprint
from envspark.llm.licenses import scan_licenses
from envspark.llm.main_text import fit_weights, extract_main_text
from envspark.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from envspark.llm.packing import tokenize_and_split, assign_to_sequences
from envspark.llm.piece_model import PieceModel
from envspark.llm.segmentation import sample_segmentations
from envspark.llm.substring_dedup import remove_spans_as_bytes, with_repeated_spans
from envspark.llm.toxicity import ToxicityModel, fit_toxicity
from envspark.llm.warc_archive import Archive
from envspark.llm.warc_records import (
    sha1_to_base32,
    get_http_field,
    parse_page_id,
    get_warc_field,
)
from envspark.workspace import resolve_output_folder

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for model evaluation."""
    return null_as_false(crc32(col("doc_id").cast("string")) % 4 == 2)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~is_held_out()))


def tokenize_word_bpe(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with word-level BPE, append EOS id 1, and split to the sequence length."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    return tokenize_and_split(
        documents, tokenizer_path, end_id=1, max_tokens=SEQUENCE_TOKENS, by_word=True
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and keep one per cluster."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, min_cosine, group_column="label")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_word_bpe(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return assign_to_sequences(checksummed, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_main_text("html", fit_weights(pages)).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    min_revisit_bytes: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Add the pages to a content-addressed WARC archive, and list the records read back from it."""
    archive = Archive(spark, f"{resolve_output_folder(spark, output_dir)}/web_archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    archive.add_pages(pages, datetime.now(UTC), min_revisit_bytes)

    records = archive.records().select(
        "header",
        with_optimizer_barrier(size=octet_length("payload"), sha1=sha1("payload")),
    )
    is_revisit = col("record_type") == "revisit"
    payload_size = when(
        is_revisit, get_http_field("Content-Length").cast("long")
    ).otherwise(col("size"))
    header_digest = substring_index(get_warc_field("WARC-Payload-Digest"), ":", -1)
    return records.withColumn("record_type", get_warc_field("WARC-Type")).select(
        parse_page_id(get_warc_field("WARC-Record-ID")).alias("page_id"),
        payload_size.alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha1_to_base32("sha1"))
        .alias("payload_digest"),
        "record_type",
        parse_page_id(get_warc_field("WARC-Refers-To")).alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a locality-sensitive fingerprint for each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def document_licenses(
    spark: SparkSession, data_dir: str, min_containment: float = 0.8
) -> DataFrame:
    """Detect the license notices in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(documents, min_containment=min_containment)


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Deduplicate substrings, keeping first occurrences, and report removal stats per document."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = reduce(
        "repeated_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return with_repeated_spans(documents, min_bytes).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(remove_spans_as_bytes("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity_model(documents, data_dir).score("text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sampled_segmentations(
    spark: SparkSession,
    data_dir: str,
    samples: int = 3,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document and decode them back to text."""
    model = PieceModel.read(_get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    documents = read_corpus_table(spark, data_dir, "documents")
    return sample_segmentations(documents, model, samples, seed=seed)


def document_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity and keep one per cluster."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SimilarityConfig(threshold))


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
