"""Pack documents into training sequences with little padding and no unnecessary splits."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    reduce,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from envspark.llm.arrays import counts_to_offsets, ragged_indices
from envspark.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    text_or_empty,
    chunk_text_batches,
)
from envspark.llm.packing_plan import PackingPattern, plan_packing
from envspark.llm.token_ids import TOKEN_ID_DTYPE, Encoder
from envspark.schemas import BIGINT, build_schema
from envspark.sources.tables import create_literal_df
from envspark.workspace import write_scratch_table

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 4096,
    *,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Returns the id, ``piece`` (zero-based index), ``start`` (token offset in the text), ``length``
    and ``token_ids`` (little-endian 32-bit integers). See :class:`Encoder` for ``by_word``.

    Every row produces at least one piece, even if its id is null or duplicated. A null or empty
    text produces a single piece containing only ``end_id``. Other columns are ignored.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder(tokenizer_definition, by_word)
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, "text", 4 << 20):
            token_ids, offsets = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            row_index, piece_index = ragged_indices(-(-token_counts // max_tokens))
            lengths = np.minimum(
                token_counts[row_index] - piece_index * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * max_tokens,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        token_ids, counts_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    schema = "id long, piece int, start long, length long, token_ids binary"
    return map_batches(texts, tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


def assign_to_sequences(
    pieces: DataFrame, max_tokens: int = 4096, max_depth: int = 8
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    Only the ``length`` histogram is collected to the driver, to plan patterns of up to ``max_depth``
    pieces. Pieces of each length are then ranked and assigned to that length's slots in order.

    Every row is assigned and keeps its other columns. Empty input returns an empty result. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``max_tokens``.
    """
    # Rank pieces within their source partition so that a frequent length doesn't become a hot key.
    materialized = write_scratch_table(
        pieces.select(
            col("length").cast("long"),
            spark_partition_id().alias("slice"),
            struct("*").alias("row"),
        )
    )
    partition_counts = materialized.groupBy("length", "slice").agg(
        F.count("*").alias("pieces")
    )
    slots = _iter_slots(
        plan_packing(_collect_length_histogram(materialized, max_tokens), max_depth)
    )
    schema = build_schema(**dict.fromkeys(_SLOT_COLUMNS, BIGINT))

    rank_offset = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("pieces")
    partition_window = Window.partitionBy("length", "slice").orderBy("file", "line")
    ranked = (
        materialized.withColumn("file", xxhash64("_metadata.file_name"))
        .withColumn("line", col("_metadata.row_index"))
        .withColumn("place", row_number().over(partition_window) - 1)
        .join(partition_counts.withColumn("earlier", rank_offset), ["length", "slice"])
        .select("length", "row", (col("earlier") + col("place")).alias("rank"))
    )
    rank_in_slot = col("rank") - col("first_rank")
    assigned_row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) div times")
        )
        .withField(
            "offset", col("first_offset") + rank_in_slot % col("times") * col("length")
        )
    )
    # Safe to broadcast: the slot count is bounded by a multiple of max_tokens for any input size.
    return (
        ranked.join(
            broadcast(create_literal_df(pieces.sparkSession, schema, slots)), "length"
        )
        .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    assigned_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and per-piece ``documents`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", id_column, "length", "token_ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts")[id_column].alias("documents"),
            col("parts.length").alias("lengths"),
            reduce("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "token_ids"
            ),
        )
    )


def _collect_length_histogram(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    counts = np.zeros(max_tokens + 1, np.int64)
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces don't have a length from 1 to {max_tokens}"
            )
        counts[length] = count
    return counts


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern part, mapping a range of piece ranks to sequences and offsets."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for parts, repeats, _ in plan:
        offset = 0
        for length, multiplicity in parts:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * multiplicity
            yield length, first_rank, next_rank[
                length
            ], multiplicity, sequence_id, offset
            offset += length * multiplicity
        sequence_id += repeats
