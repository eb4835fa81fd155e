"""Read and write WARC files as rows of ``header`` and ``payload``."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from envspark.llm.batches import Batches, map_batches
from envspark.llm.warc_records import RECORD_END

_CONTENT_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?i)\ncontent-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write records to a new directory as gzipped WARC files, treating nulls as empty."""
    parts = (coalesce(name, lit(b"")) for name in ("header", "payload"))
    writer = records.select(concat(*parts).cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "gzip", RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from uncompressed or gzipped WARC files, failing on a malformed file.

    A task loads one raw file into memory, which must be under 2 GB, and decompresses it as a
    stream.
    """

    def parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzip = stream.peek(2).startswith(_GZIP_MAGIC)
                for header, payload in _parse_records(
                    gzip.open(stream) if is_gzip else stream, file_path
                ):
                    records.append({"header": header, "payload": payload})
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records)
                        records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, parse_files, "header binary, payload binary")


def _parse_records(
    stream: BinaryIO, file_path: object
) -> Iterator[tuple[bytes, bytes]]:
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{file_path}: not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{file_path}: a record is cut off or has the wrong length"
            )
        payload_start = (
            _BLANK_LINE.search(block).end() if _HTTP_CONTENT_TYPE.search(header) else 0
        )
        yield header + block[:payload_start], block[payload_start:]
