"""Tests for query plan scalability: column pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from envspark.jobs import JOBS
from envspark.operators.merge import merge_and_score_hours
from envspark.operators.skew import salted_join
from envspark.plans.transform import transform_clean_hours
from envspark.schemas import AIR, MEASURES, WEATHER
from tests.builders import air_row, create_df, weather
from tests.compare import collect_sorted


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "measures"),
    [
        ("feed_coverage_report", set()),
        ("feed_freshness", set()),
        ("rolling_air_exposure", {"pm2_5", "ozone"}),
        (
            "rain_probability_reliability",
            {"precipitation", "precipitation_probability"},
        ),
    ],
)
def test_scans_prune_unused_measure_columns(spark, sample_dir, explain, name, measures):
    scans = re.findall(
        "ReadSchema: .*", explain(JOBS[name](spark, sample_dir), "formatted")
    )
    assert (
        scans and set(re.findall(r"\w+", " ".join(scans))) & set(MEASURES) == measures
    )


@pytest.mark.parametrize(("job", "shuffles"), [(transform_clean_hours, 3)])
def test_merge_and_gap_fill_share_a_shuffle(spark, sample_dir, explain, job, shuffles):
    plan = explain(job(spark, sample_dir, diagnostics="none"))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["csv_weather_read", "json_weather_us_units"])
def test_input_is_not_reparsed_after_quarantine(spark, sample_dir, name):
    files = JOBS[name](spark, sample_dir).inputFiles()
    assert files and all("/scratch-" in file for file in files)


def test_current_conditions_shuffles_each_feed_once_after_partial_agg(
    spark, sample_dir, explain
):
    plan = explain(JOBS["current_conditions"](spark, sample_dir))
    assert (
        plan.count("Exchange")
        == len(re.findall("Exchange.*\n.*partial_max", plan))
        == 2
    )


@pytest.mark.parametrize("name", ["best_days_per_site", "worst_allergy_sites_daily"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, explain, name
):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(JOBS[name](spark, sample_dir))
    )


def test_merge_distributes_skewed_hour_across_partitions(spark):
    merged_df = merge_and_score_hours(
        create_df(spark, [weather(0)] * 1500 + [weather(1)] * 2, WEATHER.hours_schema),
        create_df(spark, [air_row(0)] * 1001 + [air_row(1)], AIR.hours_schema),
    )
    rows_per_task = [
        size for _, size in merged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 1500 * 1001 + 2
    assert max(rows_per_task) < sum(rows_per_task) / 7


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, settings, many_tasks
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id < 20000, 0, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", "left")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 8000
    )
