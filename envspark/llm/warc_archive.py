"""A content-addressed web archive that deduplicates payloads and stores headers verbatim."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    raise_error,
    sha1,
    when,
)
from pyspark.sql.types import BinaryType

from envspark import filesystem
from envspark.llm.warc_records import (
    sha1_to_base32,
    content_address,
    compute_page_digests,
    build_page_headers,
    page_payload,
    get_warc_field,
)
from envspark.operators.skew import salted_join
from envspark.schemas import build_schema
from envspark.sources.tables import create_literal_df
from envspark.workspace import freeing_shuffles, temporary_table


@dataclass(frozen=True)
class Archive:
    """A directory with the Parquet tables ``payloads`` and ``headers``, joined on ``address``.

    Payloads are written before the headers that reference them, so an interrupted write leaves at
    worst some orphaned payloads. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def add_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Append a response or revisit record for each row of ``page_id``, ``url`` and ``html``.

        Among pages with identical payloads in one call, the highest id becomes the response. Null
        ids rank lowest, and tied rows all become responses. Null html is treated as empty, a null
        or empty url becomes ``about:blank``, and other columns are ignored.
        """
        with temporary_table(compute_page_digests(pages)) as digests:
            headers = build_page_headers(digests, captured_at, min_revisit_bytes)
            self._add(headers, pages.select(page_payload().alias("payload")))

    def add_records(self, records: DataFrame) -> None:
        """Append rows of ``header`` and ``payload``, such as those read from WARC files.

        Nulls are treated as empty. The call fails without adding any records if the payload of a
        complete response or resource doesn't match the base32 SHA-1 declared in its header.
        """
        header, payload = (coalesce(name, lit(b"")) for name in ("header", "payload"))
        declared_digest = get_warc_field("WARC-Payload-Digest")
        is_corrupt = (
            declared_digest.rlike("^sha1:[A-Z2-7]{32}$")
            & get_warc_field("WARC-Type").isin("response", "resource")
            & isnull(
                coalesce(
                    get_warc_field("WARC-Truncated"),
                    get_warc_field("WARC-Segment-Number"),
                )
            )
            & (declared_digest != concat(lit("sha1:"), sha1_to_base32("sha1")))
        )
        error = raise_error(
            concat(lit("a payload doesn't match its digest "), declared_digest)
        )
        headers = records.select(
            "header", "payload", sha1(payload).alias("sha1")
        ).select(
            when(is_corrupt, error).otherwise(header).alias("header"),
            content_address(payload).alias("address"),
        )
        self._add(headers, records.select(payload.alias("payload")))

    def records(self) -> DataFrame:
        """Return each record's exact ``header`` and ``payload`` bytes; empty for a new archive.

        Reading a payload fails if it is missing or no longer matches its content address.
        """
        joined = salted_join(
            self.headers(), self.payloads(), ["address"], "header", "left"
        )
        payload = coalesce("payload", lit(b""))
        error = raise_error(
            concat(lit("missing or damaged payload "), F.hex("address"))
        )
        verified = when(content_address(payload) == col("address"), payload).otherwise(
            error
        )
        return joined.select("header", verified.alias("payload"))

    def headers(self) -> DataFrame:
        """Return each record's ``header`` and the ``address`` of its payload."""
        return self._table("header")

    def payloads(self) -> DataFrame:
        """Return each distinct non-empty ``payload``, keyed by ``address``."""
        return self._table("payload")

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        new_payloads = (
            payloads.filter(length("payload") > 0)
            .withColumn("address", content_address("payload"))
            .dropDuplicates(["address"])
            .join(self.payloads(), "address", "left_anti")
        )
        with freeing_shuffles(self.spark):
            new_payloads.write.parquet(
                f"{self.folder}/payloads", "append", compression="zstd"
            )
            headers.write.parquet(
                f"{self.folder}/headers", "append", compression="zstd"
            )

    def _table(self, column: str) -> DataFrame:
        schema = build_schema(**dict.fromkeys(("address", column), BinaryType()))
        if not filesystem.find(self.spark, self.folder, f"{column}s"):
            return create_literal_df(self.spark, schema, [])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{column}s")
