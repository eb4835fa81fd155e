"""Test the cleaning steps: joining feeds, deduplicating and filling gaps, in that order."""

from datetime import datetime

import pytest
from pyspark.sql.functions import count, spark_partition_id

from envspark.operators.cleaning import clean_hours, distinct_hours, fill_gaps
from envspark.operators.merge import score_distinct_hours, merge_feeds, count_join_pairs
from envspark.operators.reshape import normalize_columns
from envspark.plans.transform import fill_run_gaps
from envspark.schemas import AIR, WEATHER
from tests.builders import air_row, create_df, weather
from tests.compare import assert_same_rows, collect_sorted

# Both UTC timestamps map to 01:00 in New York because of the DST fall-back.
REPEATED_HOUR = [datetime(2025, 11, 2, 5), datetime(2025, 11, 2, 6)]
NEW_YORK = "America/New_York"


@pytest.fixture
def feeds(spark):
    return lambda weather_rows, air_rows: (
        create_df(spark, weather_rows, WEATHER.hours_schema),
        create_df(spark, air_rows, AIR.hours_schema),
    )


def test_joins_only_hours_from_same_run(feeds):
    feed_dfs = feeds(
        [weather(0), weather(1), weather(2)],
        [air_row(0), air_row(1, run=1), air_row(2, site=2)],
    )
    assert merge_feeds(*feed_dfs).count() == 1


def test_dst_repeated_hour_joins_to_four_rows_by_local_time_and_two_by_utc(feeds):
    feed_dfs = feeds(
        [
            weather(hour, zone=NEW_YORK, temperature_2m=hour.hour)
            for hour in REPEATED_HOUR
        ],
        [air_row(hour, zone=NEW_YORK, ozone=hour.hour) for hour in REPEATED_HOUR],
    )
    columns = ("temperature_2m", "ozone")
    assert collect_sorted(clean_hours(*feed_dfs), *columns) == [
        (5, 5),
        (5, 6),
        (6, 5),
        (6, 6),
    ]
    assert collect_sorted(merge_feeds(*feed_dfs, on="valid_at"), *columns) == [
        (5, 5),
        (6, 6),
    ]


def test_counts_duplicates_without_materializing_join(feeds):
    feed_dfs = feeds([weather()] * 60_000, [air_row()] * 50_000)
    assert collect_sorted(score_distinct_hours(*feed_dfs), "copies") == [
        (3_000_000_000,)
    ]
    assert collect_sorted(count_join_pairs(*feed_dfs), "pairs") == [(3_000_000_000,)]


def test_gap_filling_fills_scores_but_does_not_recompute_flags(feeds):
    high_wind_row = weather(0, wind_speed_10m=20)
    null_wind_row = weather(1, wind_speed_10m=None, soil_temperature_0cm=0)
    cleaned_df = clean_hours(
        *feeds([high_wind_row, null_wind_row], [air_row(0), air_row(1)])
    )
    columns = ("hour(date)", "wind_speed_10m", "planting_readiness", "high_wind_flag")
    assert collect_sorted(cleaned_df, *columns) == [(0, 20, 62, 1), (1, 20, 62, 0)]


def test_keeps_duplicates_created_by_gap_filling(feeds):
    first, second = REPEATED_HOUR
    weather_rows = [weather(first, zone=NEW_YORK), weather(second, zone=NEW_YORK)]
    air_rows = [
        air_row(first, zone=NEW_YORK),
        air_row(second, zone=NEW_YORK, pm10=None),
    ]
    first_row, second_row = clean_hours(*feeds(weather_rows, air_rows)).collect()
    assert first_row == second_row


def test_fills_gaps_forward_then_backward_within_groups(spark):
    series = {"a": [None, 1, None, 2, None], "b": [None, None]}
    rows = [
        (key, step, value) for key in series for step, value in enumerate(series[key])
    ]
    df = create_df(spark, rows, "key string, step int, value int")
    filled_df = fill_gaps(df, ["value"], within=["key"], order=["step"])
    assert [value for *_, value in collect_sorted(filled_df)] == [
        1,
        1,
        1,
        2,
        2,
        None,
        None,
    ]


def test_fill_run_gaps_bounds_partition_size(spark, data, small_tasks):
    hours = [(0, None), (1, 5.0), (1, 5.0)]
    rows = [
        air_row(hour, run, ozone=ozone) for run in range(1500) for hour, ozone in hours
    ]
    filled_df = fill_run_gaps(spark, data(air_hours=rows))
    assert collect_sorted(filled_df.groupBy("ozone", "filled_cells").count()) == [
        (5, 0, 1500),
        (5, 1, 1500),
    ]
    partition_sizes = (
        filled_df.groupBy(spark_partition_id()).agg(count("ozone")).collect()
    )
    assert max(size for _, size in partition_sizes) <= 2 * small_tasks


def test_deduplicates_skewed_and_normal_runs_with_null_keys(spark):
    null_key_rows = [
        {**air_row(run=run), key: None}
        for run in (0, 1)
        for key in ("location_id", "valid_at")
    ]
    rows = [air_row(0)] * 12_000 + [
        air_row(1),
        air_row(0, run=1),
        air_row(1, run=1),
        *null_key_rows,
    ] * 2
    hours_df = create_df(spark, rows, AIR.hours_schema)
    assert_same_rows(distinct_hours(hours_df), hours_df.distinct())


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = create_df(spark, [], "a int, b int")
    assert normalize_columns(df.toDF(" Wind-Speed ", "PM2.5")).columns == [
        "wind_speed",
        "pm2.5",
    ]
    with pytest.raises(ValueError, match="us_aqi"):
        normalize_columns(df.toDF("US AQI", "us_aqi"))
