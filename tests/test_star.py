"""Tests for star schema rebuilds, validation, reporting and incremental loads."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count, count_distinct
from envspark.operators.merge import merge_and_score_hours
from envspark.operators.skew import expand_copies
from envspark.plans import star, star_reports
from envspark.plans.inputs import read_archived_feeds
from envspark.schemas import DIM_DATETIME, DIM_LOCATION, FACT, STAR_TABLES
from envspark.sinks.incremental import IncrementalWarehouse
from envspark.sinks.warehouse import Warehouse
from envspark.sources.tables import read_locations
from tests.builders import air_row, to_datetime, create_df, site_row, weather
from tests.compare import collect_sorted


@pytest.fixture
def folder(data):
    """Write input data with two runs for a registered site and one for an unregistered site.

    The registered site's later run starts at an earlier forecast hour than its first run.
    """
    keys = [(5, 0, 1), (6, 0, 1), (4, 1, 1), (6, 1, 1), (7, 1, 9)]
    return data(
        weather_hours=[weather(*key) for key in keys],
        air_hours=[air_row(*key) for key in keys],
        locations=[site_row(1)],
    )


def test_interrupted_rebuild_leaves_no_facts_with_stale_keys(
    spark, folder, out, monkeypatch
):
    Warehouse(spark, "stopped", out).replace(
        FACT, create_df(spark, [], STAR_TABLES[FACT])
    )
    monkeypatch.setattr(
        "envspark.operators.star.facts", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        star.star_schema_load(spark, folder, "stopped", out)
    assert not spark.catalog.tableExists(f"stopped.{FACT}")


def test_surrogate_keys_are_stable_across_interruptions_late_runs_and_new_sites(
    spark, folder, data, out, monkeypatch
):
    staging_df = merge_and_score_hours(*read_archived_feeds(spark, folder))
    locations_df = read_locations(spark, folder)
    warehouse = IncrementalWarehouse(spark, out)
    warehouse.add(1, staging_df.filter("hour(run_at) = 0"), locations_df)
    monkeypatch.setattr(warehouse.facts, "append", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        warehouse.add(2, staging_df.filter("hour(run_at) = 1"), locations_df)

    data(
        weather_hours=[weather(3, -1)],
        air_hours=[air_row(3, -1)],
        locations=[site_row(0), site_row(9)],
    )
    for _ in range(2):
        report_df = star.star_catch_up(spark, folder, schema="grown", output_dir=out)
        assert collect_sorted(
            report_df, "sum(first_load_facts)", "sum(added_facts)"
        ) == [(2, 4)]

    datetime_rows = collect_sorted(
        spark.table(f"grown.{DIM_DATETIME}"), "datetime_id", "timestamp_local"
    )
    assert datetime_rows == [
        (1, to_datetime(5)),
        (2, to_datetime(6)),
        (3, to_datetime(4)),
        (4, to_datetime(7)),
        (5, to_datetime(3)),
    ]
    location_rows = collect_sorted(
        spark.table(f"grown.{DIM_LOCATION}"), "env_id", "location_id"
    )
    assert location_rows == [(1, 1), (2, 0), (3, 9)]
    assert collect_sorted(spark.table(f"grown.{FACT}"), "fact_id") == [
        (key,) for key in range(1, 7)
    ]


def test_catch_up_completes_partially_loaded_run_and_hour(spark, data, out):
    data_dir = data(
        weather_hours=[weather(0), weather(1), weather(site=9)],
        air_hours=[air_row(0), air_row(site=9)],
        locations=[site_row(1)],
    )
    locations_df = read_locations(spark, data_dir)
    IncrementalWarehouse(spark, out).catch_up(
        *read_archived_feeds(spark, data_dir), locations_df
    )
    report_df = star.star_catch_up(
        spark, data(air_hours=[air_row(0), air_row(1)]), output_dir=out
    )
    assert collect_sorted(
        report_df, "hour(date)", "first_load_facts", "added_facts"
    ) == [(0, 1, 1), (1, 0, 1)]
    quarantined_df = spark.read.parquet(f"{out}/quarantine/unregistered_sites")
    assert collect_sorted(quarantined_df, "location_id") == [(9,)]


def test_catch_up_shuffles_only_duplicate_facts_and_partially_loaded_hours(
    spark, data, out, monkeypatch
):
    shuffled_counts = []

    def spy_expand_copies(facts_df):
        shuffled_counts.append(facts_df.count())
        return expand_copies(facts_df)

    monkeypatch.setattr("envspark.sinks.incremental.expand_copies", spy_expand_copies)
    data_dir = data(
        weather_hours=[weather(hour) for hour in range(8)], locations=[site_row(1)]
    )
    warehouse = IncrementalWarehouse(spark, out)
    for hours in ([1, 1, 3, 5], [0, 2, 3, 4, 6, 7]):
        data(air_hours=[air_row(hour) for hour in hours])
        warehouse.catch_up(
            *read_archived_feeds(spark, data_dir), read_locations(spark, data_dir)
        )
    fact_counts_df = warehouse.by_hour(
        warehouse.facts.read(), count("*").alias("facts")
    )
    assert collect_sorted(fact_counts_df, "hour(date)", "facts") == list(
        enumerate([1, 2, 1, 2, 1, 1, 1, 1])
    )
    assert shuffled_counts == [1, 1]


def test_catch_up_preserves_all_duplicates_in_skewed_run(spark, data, out):
    data_dir = data(
        weather_hours=[weather(0)] * 12_000 + [weather(1), weather(0, run=1)],
        air_hours=[air_row(0), air_row(1), air_row(0, run=1)],
        locations=[site_row(1)],
    )
    warehouse = IncrementalWarehouse(spark, out)
    warehouse.catch_up(
        *read_archived_feeds(spark, data_dir), read_locations(spark, data_dir)
    )
    fact_counts_df = warehouse.by_hour(
        warehouse.facts.read(), count_distinct("fact_id").alias("facts")
    )
    actual = collect_sorted(fact_counts_df, "hour(run_at)", "hour(date)", "facts")
    assert actual == [(0, 0, 12_000), (0, 1, 1), (1, 0, 1)]


@pytest.mark.parametrize("job", [star.star_dim_location, star.star_dim_datetime])
def test_dimension_rebuild_leaves_no_facts_with_stale_keys(spark, data, out, job):
    def write_site_data(location_id: int) -> str:
        return data(
            locations=[site_row(location_id)],
            weather_hours=[weather(location_id, site=location_id)],
            air_hours=[air_row(location_id, site=location_id)],
        )

    star.star_load_validation(spark, write_site_data(5), "rekeyed", out)
    job(spark, write_site_data(7), "rekeyed", out)
    rollup_df = star_reports.star_calendar_rollup(spark, data(), "rekeyed").filter(
        "level = 'all'"
    )
    assert collect_sorted(rollup_df, "location_id", "fact_rows") == [(5, 1)]
    assert collect_sorted(spark.sql(f"SHOW PARTITIONS rekeyed.{FACT}")) == [
        ("local_week=2026-04-27",)
    ]

    job(spark, write_site_data(1), "rekeyed", out)
    assert not spark.catalog.tableExists(f"rekeyed.{FACT}")
