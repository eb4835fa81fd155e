"""Tests that table maintenance jobs are idempotent and can resume after an interruption."""

from datetime import date
from pathlib import Path

import pytest

from envspark.operators.cleaning import clean_hours
from envspark.plans import maintenance
from envspark.plans.backfill import Backfill
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import WEATHER
from tests.builders import air_row, response_row, weather
from tests.compare import assert_same_rows, collect_sorted

DAYS = [date(2026, 5, day) for day in (1, 2, 3)]


def list_paths(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*"))


@pytest.mark.parametrize(
    "job", [maintenance.current_forecast_upsert, maintenance.site_forecast_replace]
)
def test_batch_update_is_idempotent(spark, awkward_dir, out, job):
    first_result = job(spark, awkward_dir, out).toArrow()
    assert len(first_result["outcome"].unique()) == 3
    assert_same_rows(job(spark, awkward_dir, out), first_result)


@pytest.mark.parametrize(
    "job", [maintenance.current_forecast_upsert, maintenance.site_forecast_replace]
)
def test_batch_update_writes_only_changed_rows(spark, data, out, job):
    input_dir = data(
        weather_hours=[
            weather(hour, site=site_id) for site_id in range(50) for hour in range(4)
        ],
        weather_responses=[
            response_row(WEATHER, run=1, site=7),
            response_row(WEATHER, run=-1, site=8),
            response_row(WEATHER, run=1, site=9, error="down"),
        ],
    )
    assert job(spark, input_dir, out).select("location_id").distinct().count() == 50
    latest_commit_df = spark.read.parquet(str(max(Path(out).glob("*/commit-*"))))
    assert collect_sorted(latest_commit_df, "location_id") == [(7,)] * 3
    quarantined_df = spark.read.parquet(f"{out}/quarantine/weather_responses")
    assert collect_sorted(quarantined_df, "location_id", "status") == [
        (9, "request_failed")
    ]


def test_compaction_reduces_storage_size(spark, sample_dir, out):
    assert maintenance.archive_retention(spark, sample_dir, output_dir=out).count() > 0
    output_bytes = sum(
        file.stat().st_size for file in list_paths(out) if file.is_file()
    )
    assert output_bytes < 0.8 * Path(sample_dir, "air_hours.parquet").stat().st_size


def test_interrupted_compaction_preserves_all_rows(spark, data, out, monkeypatch):
    def inject_failure(df, _):
        return df.filter("raise_error('stopped') IS NULL")

    input_dir = data(air_hours=[air_row(run=run) for run in range(5)])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(maintenance, "keep_runs", inject_failure)
        maintenance.archive_retention(spark, input_dir, output_dir=out)
    report_df = maintenance.archive_retention(spark, input_dir, output_dir=out)
    assert collect_sorted(report_df, "rows_before", "rows_kept") == [(5, 3)]


def test_compaction_is_idempotent_and_preserves_source(spark, data, out):
    input_dir = data(air_hours=[air_row(hour=run, run=run) for run in (0, 1, 2, 3, 3)])
    source_paths = list_paths(input_dir)
    count_columns = ("rows_before", "rows_kept", "hours_lost")
    for expected in [(5, 3, 1), (3, 3, 0)]:
        report_df = maintenance.archive_retention(spark, input_dir, output_dir=out)
        assert collect_sorted(report_df, *count_columns) == [expected]
    assert list_paths(input_dir) == source_paths


def test_backfill_skips_committed_days_and_overwrites_uncommitted_day(
    spark, data, out, monkeypatch
):
    runs = (0, 24, 30, 48)
    feed_dfs = read_archived_feeds(
        spark,
        data(
            weather_hours=[weather(60, run) for run in runs],
            air_hours=[air_row(60, run) for run in runs],
        ),
    )
    assert Backfill(spark, out).run(*feed_dfs, before=DAYS[1]) == DAYS[:1]
    first_day_paths = list_paths(f"{out}/clean_hours/run_day={DAYS[0]}")

    interrupted_backfill = Backfill(spark, out)
    monkeypatch.setattr(interrupted_backfill.ledger, "append", lambda _: None)
    interrupted_backfill.run(*feed_dfs, before=DAYS[2])

    backfill = Backfill(spark, out)
    assert backfill.run(*feed_dfs, rows_per_commit=2) == DAYS[1:]
    assert_same_rows(backfill.read().drop("run_day"), clean_hours(*feed_dfs))
    assert [attempt for _, attempt, *_ in collect_sorted(backfill.ledger.read())] == [
        1,
        3,
        3,
    ]
    assert len(backfill.ledger.commits) == 3
    assert first_day_paths <= list_paths(out)

    final_paths = list_paths(out)
    assert backfill.run(*feed_dfs) == []
    assert list_paths(out) == final_paths
