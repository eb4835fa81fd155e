"""Tests for the CSV and committed table sinks, with a focus on write failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from envspark.schemas import BIGINT, STRING, build_schema
from envspark.sinks.committed import CommittedTable
from envspark.sinks.files import read_csv, write_csv
from tests.builders import to_datetime, create_df
from tests.compare import collect_sorted

NOTES_SCHEMA = build_schema(bed=BIGINT, note=STRING)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, list(rows), NOTES_SCHEMA)


@pytest.fixture
def failing_notes(spark):
    """Return a DataFrame that fails only when its last partition is evaluated."""
    note = when(col("id") == 7, raise_error("lost")).otherwise("new")
    return spark.range(0, 8, 1, 8).select(col("id").alias("bed"), note.alias("note"))


def test_csv_round_trip_preserves_double_and_timestamp_precision(spark, out):
    rows = [
        (to_datetime(0), 0.1 + 0.2),
        (to_datetime(1).replace(microsecond=123456), None),
        (to_datetime(2), 1e-300),
    ]
    df = create_df(spark, rows, "date timestamp_ntz, value double")
    assert write_csv(df, out, "values") == 3
    assert collect_sorted(read_csv(spark, out, "values", df.schema)) == rows


def test_failed_commit_preserves_existing_data(spark, out, notes, failing_notes):
    table = CommittedTable(spark, out, NOTES_SCHEMA)
    table.replace(notes((1, "old")))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_notes)
    assert (
        collect_sorted(table.read())
        == collect_sorted(CommittedTable(spark, out, NOTES_SCHEMA).read())
        == [(1, "old")]
    )


def test_commit_without_success_marker_is_ignored(spark, out, notes):
    CommittedTable(spark, out, NOTES_SCHEMA).append_once(
        notes((1, "cut short")), batch=5
    )
    next(Path(out).glob("commit-*/_SUCCESS")).unlink()
    table = CommittedTable(spark, out, NOTES_SCHEMA)
    assert table.read().isEmpty()
    for note in ("repeated", "repeated again"):
        table.append_once(notes((1, note)), batch=5)
    assert collect_sorted(table.read()) == [(1, "repeated")]


def test_compaction_limits_commit_count(spark, out, notes, monkeypatch):
    def get_latest_notes(changes_df):
        return changes_df.groupBy("bed").agg(F.max("note").alias("note"))

    monkeypatch.setattr("envspark.sinks.committed.COMPACTED_AT_ONCE", 3)
    table = CommittedTable(spark, out, NOTES_SCHEMA, resolve=get_latest_notes)
    dir_counts = []
    for batch_id in [*range(28), 5]:
        table.append_once(notes((batch_id % 2, f"{batch_id:02d}")), batch_id)
        table.compact()
        dir_counts.append(len(list(Path(out).iterdir())))
    assert max(dir_counts) <= 10
    reopened_table = CommittedTable(spark, out, NOTES_SCHEMA, resolve=get_latest_notes)
    assert [commit[:2] for commit in reopened_table.commits] == [(0, 26), (27, 27)]
    assert collect_sorted(reopened_table.read()) == [(0, "26"), (1, "27")]
    assert reopened_table.changes().count() == 3


def test_expire_removes_only_superseded_commits_written_by_same_instance(
    spark, out, notes
):
    CommittedTable(spark, out, NOTES_SCHEMA).replace(notes((1, "of an earlier job")))
    table = CommittedTable(spark, out, NOTES_SCHEMA)
    for note in ("second", "third", "fourth"):
        table.replace(notes((1, note)))
    table.expire()
    assert collect_sorted(spark.read.parquet(*table.superseded())) == [
        (1, "of an earlier job")
    ]
    assert collect_sorted(CommittedTable(spark, out, NOTES_SCHEMA).read()) == [
        (1, "fourth")
    ]
