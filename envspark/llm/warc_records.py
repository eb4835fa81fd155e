"""WARC records as two binary columns: the verbatim ``header`` and the ``payload``.

The header is everything before the payload, including the HTTP header if there is one. A
serialized record consists of its header, its payload and two CRLFs.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    rtrim,
    sha1,
    sha2,
    split_part,
    substring,
    translate,
    unhex,
    when,
)

from envspark.operators.skew import salted_join

RECORD_END = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def content_address(payload: Column | str) -> Column:
    """Return a payload's storage key. Uses SHA-256 because SHA-1 is not collision resistant."""
    return unhex(sha2(payload, 256))


def sha1_to_base32(sha1_hex: Column | str) -> Column:
    """Convert a hex SHA-1 digest to the base32 encoding conventionally used in WARC headers."""
    groups = (
        conv(substring(sha1_hex, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    return translate(
        concat(*(lpad(group, 8, "0") for group in groups)), _DIGITS, _BASE32
    )


def get_warc_field(name: str, header: Column | str = "header") -> Column:
    """Extract a field from a record's WARC header, or null if it is missing."""
    return _get_header_field(header, 1, name)


def get_http_field(name: str, header: Column | str = "header") -> Column:
    """Extract a field from a record's HTTP header, or null if it is missing."""
    return _get_header_field(header, 2, name)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by :func:`build_page_headers`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def page_payload() -> Column:
    """Return a page's ``html`` as UTF-8 bytes, treating null as empty."""
    return coalesce("html", lit("")).cast("binary")


def compute_page_digests(pages: DataFrame) -> DataFrame:
    """Compute the digests and metadata needed to build headers without shuffling payloads."""
    return pages.select(
        col("page_id").cast("long"),
        "url",
        octet_length(page_payload()).alias("size"),
        sha1(page_payload()).alias("sha1"),
        content_address(page_payload()).alias("address"),
    )


def build_page_headers(
    digests: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build a ``header`` and payload ``address`` for each row of :func:`compute_page_digests`.

    Among pages that share a payload of at least ``min_revisit_bytes``, the highest id becomes the
    response record. The others become revisit records, which reference it and have no payload.
    """
    originals = digests.groupBy("address").agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    pages = salted_join(digests, originals, ["address"], "page_id", counted_in="pages")
    is_revisit = ~col("page_id").eqNullSafe(col("original")) & (
        col("size") >= min_revisit_bytes
    )

    url = nullif("url", lit(""))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_header = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _format_record_id("page_id"),
            "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(url, lit("about:blank")),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32("sha1")),
            "WARC-Refers-To": when(is_revisit, _format_record_id("original")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header)
            + when(is_revisit, 0).otherwise(col("size")),
        },
    )
    address = when(is_revisit, content_address(lit(b""))).otherwise(col("address"))
    return pages.select(concat(warc_header, http_header).cast("binary"), address).toDF(
        "header", "address"
    )


def _format_record_id(id_column: str) -> Column:
    return format_string("<urn:page:%s:%s>", id_column, substring("sha1", 1, 16))


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(RECORD_END))


def _get_header_field(header: Column | str, block_number: int, name: str) -> Column:
    text = make_valid_utf8(
        (col(header) if isinstance(header, str) else header).cast("string")
    )
    block = split_part(text, lit(RECORD_END), lit(block_number))
    value = regexp_extract(block, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))
