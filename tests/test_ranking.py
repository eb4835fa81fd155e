"""Tests for dense surrogate keys and exact quantiles, which both rank rows across partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from envspark.operators.keys import get_max_key, with_dense_key
from envspark.operators.quantiles import count_values, exact_quantiles, median_and_mad
from envspark.plans.audits import weather_outliers
from envspark.workspace import checkpoint
from tests.builders import to_datetime, create_df, weather
from tests.compare import collect_sorted

pytestmark = pytest.mark.usefixtures("many_tasks")

GROUPS = {
    "constant": [0.1] * 7,
    "mostly one value": [0.0] * 500 + list(range(40)),
    "pair": [1.0, 2.0],
    "single": [4.0],
    "spread": list(np.random.default_rng(5).normal(size=1000)),
}


@pytest.fixture
def counts(spark):
    rows = [
        (name, value) for name, values in GROUPS.items() for value in [*values, None]
    ]
    return count_values(create_df(spark, rows, "name string, value double"), ["name"])


def test_dense_keys_follow_sort_order_and_start_after_offset(spark):
    unsorted_df = spark.range(1000).select((col("id") * 7919 % 1000).alias("value"))
    keyed_df = with_dense_key(unsorted_df, "key", order_by="value", after=50)
    assert collect_sorted(keyed_df) == [(value + 51, value) for value in range(1000)]
    assert get_max_key(keyed_df, "key") == 1050


def test_dense_keys_have_no_gaps_with_duplicates_and_empty_partitions(spark):
    duplicates_df = (
        spark.range(0, 800, 1, 8).filter("id < 150 OR id >= 700").select(lit("same"))
    )
    assert collect_sorted(with_dense_key(duplicates_df, "key"), "key") == [
        (key,) for key in range(1, 251)
    ]


def test_max_key_is_zero_for_empty_input(spark):
    assert get_max_key(with_dense_key(spark.range(0), "key", order_by="id"), "key") == 0


def test_exact_quantiles_match_numpy(counts):
    probabilities = {"least": 0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "greatest": 1}
    actual = collect_sorted(exact_quantiles(counts, ["name"], probabilities))
    assert actual == [
        pytest.approx(
            (name, len(values), *np.quantile(values, list(probabilities.values())))
        )
        for name, values in GROUPS.items()
    ]


def test_median_and_mad_match_numpy(counts):
    expected = []
    for name, values in GROUPS.items():
        median = np.median(values)
        expected.append(
            pytest.approx((name, len(values), median, np.median(abs(values - median))))
        )
    assert collect_sorted(median_and_mad(counts, ["name"])) == expected


def test_outlier_detection_limits_range_partition_size(
    spark, data, small_tasks, monkeypatch
):
    max_range_sizes = []

    def checkpoint_spy(ranges_df):
        checkpointed_df = checkpoint(ranges_df)
        max_range_sizes.append(
            checkpointed_df.groupBy("range").count().agg(F.max("count")).first()[0]
        )
        return checkpointed_df

    monkeypatch.setattr("envspark.operators.quantiles.checkpoint", checkpoint_spy)
    values = [*range(3000), 10_000]
    rows = [weather(run=run, temperature_2m=value) for run, value in enumerate(values)]
    outliers_df = weather_outliers(spark, data(weather_hours=rows))
    assert collect_sorted(outliers_df) == [
        (1, to_datetime(3000), to_datetime(0), "temperature_2m", 10_000, 1500, 750)
    ]
    assert max(max_range_sizes) <= 2 * small_tasks
