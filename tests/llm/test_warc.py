"""Test byte-exact WARC round trips through the archive and files. All records are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from envspark.definitions import load_query
from envspark.llm.jobs import archived_pages
from envspark.llm.warc_archive import Archive
from envspark.llm.warc_files import read_warc_files, write_warc_files
from envspark.llm.warc_records import get_warc_field
from tests.builders import create_df
from tests.compare import assert_same_rows, run_sql, collect_sorted
from tests.llm.prose import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2026, 5, 1, 12, tzinfo=UTC)
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_warc_record(
    payload: bytes, http_headers: bytes = b"", declared: bytes | None = None
) -> bytes:
    digest = base64.b32encode(
        hashlib.sha1(payload if declared is None else declared).digest()
    )
    content_type = b"application/http" if http_headers else b"image/png"
    return (
        b"WARC/1.0\r\nwarc-type:  response\r\nX-Odd: \xff\r\nWARC-Payload-Digest: sha1:%b\r\n"
        b"Content-Type: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (digest, content_type, len(http_headers + payload), http_headers + payload)


def test_files_round_trip_with_deduplicated_payloads(spark, tmp_path, out):
    image = bytes(range(256))
    http_headers = b"HTTP/1.1 200 OK\nServer: x\n\n"
    records = [
        make_warc_record(image),
        make_warc_record(image, http_headers),
        make_warc_record(b""),
        make_warc_record(EMBEDDED_WARC_HEADER.encode(), http_headers),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = Archive(spark, out)
    for name in ("a.warc", "b.warc.gz"):
        archive.add_records(read_warc_files(spark, str(tmp_path / name)))
    assert archive.payloads().count() == 2

    write_warc_files(archive.records(), str(tmp_path / "export"), records_per_file=1)
    exported = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("export/*.gz")
    ]
    assert sorted(filter(None, exported)) == sorted(records * 2)


def test_digest_mismatch_or_truncated_file_adds_no_records(spark, tmp_path, out):
    corrupt_records = {
        "doesn't match": make_warc_record(b"changed", declared=b"sent"),
        "cut off": make_warc_record(b"abc")[:-6],
    }
    for message, content in corrupt_records.items():
        (path := tmp_path / f"{len(content)}.warc").write_bytes(
            make_warc_record(b"fine") + content
        )
        with pytest.raises(Exception, match=message):
            Archive(spark, out).add_records(read_warc_files(spark, str(path)))
    assert Archive(spark, out).records().isEmpty()


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(0), lambda df: df.withColumn("payload", lit(b"?"))]
)
def test_read_fails_on_missing_or_corrupt_payload(spark, out, monkeypatch, damage):
    archive = Archive(spark, out)
    archive.add_pages(create_df(spark, [(1, "u", "text")], PAGES_SCHEMA), NOON)
    payloads_df = damage(archive.payloads())
    monkeypatch.setattr(Archive, "payloads", lambda _: payloads_df)
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()


def test_edge_case_pages_produce_valid_records(spark, tmp_path, out):
    pages = [
        (1, "a b\r\nX: y", EMBEDDED_WARC_HEADER),
        (2, None, EMBEDDED_WARC_HEADER),
        (2, None, EMBEDDED_WARC_HEADER),
        (None, "n", EMBEDDED_WARC_HEADER),
    ]
    pages_df = create_df(spark, [*pages, (3, "s", "x"), (4, "t", "x")], PAGES_SCHEMA)
    archive = Archive(spark, out)
    archive.add_pages(
        pages_df.selectExpr("*", "1 AS size", "1 AS address"), NOON, min_revisit_bytes=2
    )
    archive.add_pages(create_df(spark, [], PAGES_SCHEMA), NOON)
    write_warc_files(archive.records(), str(tmp_path / "export"))
    exported_df = read_warc_files(spark, str(tmp_path / "export"))
    assert collect_sorted(exported_df) == collect_sorted(archive.records())

    fields_df = exported_df.select(
        get_warc_field("WARC-Target-URI"), get_warc_field("WARC-Type"), "payload"
    )
    assert collect_sorted(fields_df) == [
        ("a%20b%0D%0AX:%20y", "revisit", b""),
        *[("about:blank", "response", EMBEDDED_WARC_HEADER.encode())] * 2,
        ("n", "revisit", b""),
        ("s", "response", b"x"),
        ("t", "response", b"x"),
    ]


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    bodies = [
        None,
        "",
        EMBEDDED_WARC_HEADER,
        generate_text(200_000, 1),
        *["<p>a frequent page"] * 500,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    create_df(spark, rows, PAGES_SCHEMA).write.parquet(
        str(Path(tmp_path, "pages.parquet"))
    )
    for data_dir in (sample_dir, str(tmp_path)):
        expected = run_sql(data_dir, load_query("page_record_types"))
        assert_same_rows(archived_pages(spark, data_dir), expected)
