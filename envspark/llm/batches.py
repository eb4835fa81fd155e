"""Running NumPy and Arrow code in Spark's tasks, a bounded portion of rows at a time."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import StructType

from envspark import filesystem
from envspark.llm.arrays import chunk_by_size, find_runs
from envspark.workspace import get_checkpoint_folder

Batches = Iterable[pa.RecordBatch]


def text_or_empty(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return coalesce(text, lit(""))


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for work that uses this package."""
    _ship_package(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, portion_bytes: int = 1 << 20
) -> Callable[..., Column]:
    """A column function that hands ``compute`` portions of a text column and any further ones."""
    _ship_package(SparkSession.active())

    def in_portions(*columns: pa.Array) -> pa.Array:
        parts = chunk_by_size(byte_lengths(columns[0]), portion_bytes)
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    in_portions.__name__ = compute.__name__
    return arrow_udf(in_portions, result_type)


def chunk_text_batches(
    batches: Batches, column: str, limit: int, least: int = 0
) -> Iterator[pa.RecordBatch]:
    """The batches in portions of up to ``limit`` bytes of text; a row counts ``least`` or more."""
    for batch in batches:
        for part in chunk_by_size(
            np.maximum(byte_lengths(batch[column]), least), limit
        ):
            yield batch[part]


def align_batches_to_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by integer keys, cut anew so that none divides a group."""
    unfinished: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        starts, _ = find_runs(*(rows[key].to_numpy() for key in keys))
        if starts[-1]:
            yield rows[: starts[-1]]
        unfinished = [rows[starts[-1] :]]
    yield from unfinished


def iter_group_slices(rows: pa.RecordBatch, *keys: str) -> Iterator[slice]:
    """The rows of each group in a batch that is sorted by integer keys."""
    starts, sizes = find_runs(*(rows[key].to_numpy() for key in keys))
    return map(slice, starts.tolist(), (starts + sizes).tolist())


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The bytes of each text, or the items of each list; 0 for null."""
    measure = pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    return measure(texts).fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(byte_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and the offsets between the lists."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings between the offsets of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_list(texts: pa.Array) -> list:
    """Texts or byte strings as Python objects; much faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, so that it needn't be installed there."""
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with ZipFile(content, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    file = filesystem.qualify_path(
        spark, f"{get_checkpoint_folder(spark)}/envspark/code-{uuid4().hex}.zip"
    )
    filesystem.write_bytes(spark, file, content.getvalue())
    filesystem.delete_on_exit(spark, file)
    spark.sparkContext.addPyFile(file)
