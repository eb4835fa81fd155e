"""Tests for the files and logs written by the ETL job and its extract steps."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from envspark.jobs import JOBS
from envspark.operators.cleaning import distinct_hours
from envspark.plans import csv_staging, extract
from envspark.plans.transform import drop_duplicate_hours
from envspark.schemas import AIR, FEEDS, WEATHER
from envspark.sinks.files import read_csv
from envspark.sources.responses import extract_hours, find_mergeable_runs
from envspark.sources.tables import read_hours, read_json_responses, read_split_hours
from envspark.streaming.hours import stream_current_air_table
from tests.builders import (
    NAN,
    air_row,
    to_datetime,
    csv_file_row,
    create_df,
    payload_row,
    response_row,
    weather,
)
from tests.compare import assert_same_rows, collect_sorted


def make_response_tables(*runs: dict) -> dict[str, list[dict]]:
    return {
        feed.responses_table: [response_row(feed, **run) for run in runs]
        for feed in FEEDS
    }


def test_runs_are_mergeable_when_local_hours_overlap(spark):
    air_time_axes = {
        1: {},
        2: {"start": 2},
        3: {"start": 3},
        4: {"start": -5.5, "timezone": "Asia/Kolkata"},
        5: {"timezone": "Asia/Kolkata"},
        6: {"interval": 0},
    }
    weather_rows = [response_row(WEATHER, site=site) for site in air_time_axes]
    air_rows = [
        response_row(AIR, site=site, **axis) for site, axis in air_time_axes.items()
    ]
    runs_df = find_mergeable_runs(
        create_df(spark, weather_rows, WEATHER.responses_schema),
        create_df(spark, air_rows, AIR.responses_schema),
    )
    assert collect_sorted(runs_df, "location_id") == [(1,), (2,), (4,)]


def test_extract_overwrites_csv_and_quarantine(spark, data, out, logs):
    valid_row = response_row(
        WEATHER, steps=1, temperature_2m=[NAN], timezone="Asia/Kolkata"
    )
    input_dir = data(
        weather_responses=[
            valid_row,
            valid_row,
            response_row(WEATHER, site=2, timezone="auto"),
        ]
    )
    for _ in range(2):
        extract.extract_weather_feed(spark, input_dir, out)

    (file,) = Path(out, "weather_soil").glob("*.csv")
    assert file.read_text().splitlines() == [
        ",".join(WEATHER.hours_schema.names),
        "1,2026-05-01 00:00:00,2026-05-01 00:00:00,2026-05-01 05:30:00,,50.0,10.0,0.0,6.0,74.0,0.2",
    ]
    quarantined_df = spark.read.parquet(f"{out}/quarantine/weather_responses")
    assert collect_sorted(quarantined_df, "location_id", "status") == [
        (2, "bad_timezone")
    ]
    assert "Extracted 1 weather rows" in logs.text


def test_reads_responses_from_json_lines(spark, tmp_path):
    rows = [response_row(AIR, timezone="Europe/Zurich", ozone=[1.5, None, 3])]
    file = tmp_path / "air.jsonl"
    file.write_text(json.dumps(rows[0], default=str))
    assert_same_rows(
        extract_hours(read_json_responses(spark, str(file), AIR), AIR),
        extract_hours(create_df(spark, rows, AIR.responses_schema), AIR),
    )


def test_trim_writes_only_requested_days(spark, data, out):
    input_dir = data(
        weather_hours=[weather(hour, run=12) for hour in (-1, 0, 0, 8 * 24 - 1, 8 * 24)]
    )
    extract.request_window_trim(spark, input_dir, output_dir=out)
    trimmed_df = spark.read.parquet(f"{out}/trimmed_weather_hours")
    assert trimmed_df.columns == WEATHER.hours_schema.names
    assert collect_sorted(trimmed_df, "valid_at") == [
        (to_datetime(0),),
        (to_datetime(8 * 24 - 1),),
    ]


def test_trim_limits_rows_written_per_task(spark, data, out, small_tasks):
    rows = [air_row(hour, site=site) for site in range(1500) for hour in (-1, 0, 1, 1)]
    report_df = extract.request_window_trim(spark, data(air_hours=rows), output_dir=out)
    assert (
        collect_sorted(report_df, "early_rows", "beyond_rows", "kept_rows")
        == [(1, 0, 2)] * 1500
    )
    files = Path(out, "trimmed_air_hours").glob("*.parquet")
    rows_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert sum(rows_per_task) == 3000
    assert max(rows_per_task) <= small_tasks


def test_trim_limits_rows_read_per_task(
    spark, data, out, small_tasks, settings, monkeypatch
):
    settings("spark.sql.files.openCostInBytes", "1")
    input_dir = data(
        air_hours=[air_row(hour, site=site) for site in range(3000) for hour in (-1, 0)]
    )
    (file,) = Path(input_dir, "air_hours.parquet").iterdir()
    pq.write_table(pq.read_table(file), file, row_group_size=small_tasks // 5)
    scans = []
    monkeypatch.setattr(
        extract, "distinct_hours", lambda df: scans.append(df) or distinct_hours(df)
    )
    report_df = extract.request_window_trim(spark, input_dir, output_dir=out)
    assert (
        collect_sorted(report_df, "early_rows", "beyond_rows", "kept_rows")
        == [(1, 0, 1)] * 3000
    )
    counts_by_scan = [
        scan.groupBy(spark_partition_id()).count().collect() for scan in scans
    ]
    rows_per_task = [
        size for partition_counts in counts_by_scan for _, size in partition_counts
    ]
    assert sum(rows_per_task) == 6000
    assert max(rows_per_task) <= 3 * small_tasks


def test_read_split_hours_respects_session_config_without_side_effects(
    spark, data, settings
):
    settings("spark.sql.files.maxPartitionBytes", "1k")
    input_dir = data(
        air_hours=[
            air_row(0),
            air_row(0),
            air_row(1, ozone=NAN),
            {**air_row(2), "run_at": None},
        ]
    )
    original_conf = spark.conf.getAll
    split_df = read_split_hours(spark, input_dir, AIR)
    baseline_df = read_hours(spark, input_dir, AIR)
    assert split_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "air_hours_*")
    assert split_df.rdd.getNumPartitions() == baseline_df.rdd.getNumPartitions() > 1
    assert_same_rows(split_df, baseline_df)


def test_csv_exports_match_returned_rows(spark, awkward_dir, out):
    final_df = csv_staging.csv_staged_export(spark, awkward_dir, out)
    merged_df = final_df.select(final_df.columns[:29])
    assert_same_rows(
        read_csv(spark, out, csv_staging.FINAL_EXPORT, final_df.schema), final_df
    )
    assert_same_rows(
        read_csv(spark, out, csv_staging.MERGED_EXPORT, merged_df.schema), merged_df
    )
    assert spark.read.parquet(f"{out}/quarantine/csv_lines").count() > 0


@pytest.mark.parametrize(
    ("name", "message"),
    [
        ("drop_duplicate_hours", "Removed 2 duplicate rows"),
        ("merge_feeds_local_hour", "The merge gives 7 rows"),
        ("transform_clean_hours", "Of 7 merged rows, 5 are duplicates"),
        ("csv_air_cleanup", "Removed 3 duplicate lines"),
    ],
)
def test_logs_duplicate_counts(spark, data, logs, name, message):
    input_dir = data(
        weather_hours=[weather(0)] * 3 + [weather(1)],
        air_hours=[air_row(0)] * 2 + [air_row(1)],
        csv_files=[csv_file_row("date,ozone\n" + f"{to_datetime(0)},1\n" * 4, "air")],
    )
    JOBS[name](spark, input_dir)
    assert message in logs.text


@pytest.mark.parametrize(
    ("name", "place", "column", "reason"),
    [
        ("response_validation", "weather_responses", "status", "request_failed"),
        ("response_validation", "air_responses", "status", "bad_length"),
        ("extract_air_feed", "air_responses", "status", "bad_length"),
        ("soil_gap_repair", "weather_responses", "status", "request_failed"),
        ("csv_weather_read", "weather_csv_lines", "line_no", 3),
        ("csv_reject_report", "csv_lines", "line_no", 3),
        ("json_weather_us_units", "weather_payloads", "reason", "not_json"),
    ],
)
def test_quarantines_only_invalid_input(spark, data, out, name, place, column, reason):
    input_dir = data(
        weather_responses=[
            response_row(WEATHER),
            response_row(WEATHER, site=2, error="down"),
        ],
        air_responses=[response_row(AIR), response_row(AIR, site=2, ozone=[1.0])],
        csv_files=[csv_file_row(f"date,temperature_2m\n{to_datetime(0)},1\nsoon,2")],
        api_payloads=[
            payload_row(1, '{"hourly": {"time": [0]}}'),
            payload_row(2, "<html>"),
        ],
    )
    JOBS[name](spark, input_dir, output_dir=out)
    assert collect_sorted(spark.read.parquet(f"{out}/quarantine/{place}"), column) == [
        (reason,)
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("weather_flag_history", "weather_flag_history"),
        ("temperature_bias_by_site", "temperature_bias"),
    ],
)
def test_writes_result_table(spark, awkward_dir, out, name, table):
    result_df = JOBS[name](spark, awkward_dir, output_dir=out)
    assert_same_rows(spark.read.parquet(f"{out}/{table}"), result_df)


@pytest.mark.parametrize("job", [drop_duplicate_hours, stream_current_air_table])
def test_partitioned_and_unpartitioned_archives_give_same_result(
    spark, awkward_dir, tmp_path, job
):
    for feed in FEEDS:
        hourly_df = read_hours(spark, awkward_dir, feed).selectExpr(
            "*", "year(run_at) AS run_year"
        )
        hourly_df.write.partitionBy("run_year").parquet(
            f"{tmp_path}/{feed.hours_table}.parquet"
        )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, awkward_dir))
