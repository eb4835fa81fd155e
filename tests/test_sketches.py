"""Test that sketch estimates stay within their error bounds and exact metrics match exactly."""

import numpy as np
import pytest
from envspark.plans import sketches
from envspark.schemas import WEATHER
from tests.compare import run_sql, collect_sorted


def sorted_values(data_dir: str, sql: str, group_keys: str) -> dict[tuple, np.ndarray]:
    grouped_sql = f"SELECT {group_keys}, list(value) FROM ({sql}) WHERE value IS NOT NULL GROUP BY ALL"
    rows = (row.values() for row in run_sql(data_dir, grouped_sql).to_pylist())
    return {tuple(key): np.sort(values) for *key, values in rows}


def assert_quantiles(
    values: np.ndarray, estimates: dict[float, float], rank_error: float
) -> None:
    assert (
        values[0] <= min(estimates.values()) and max(estimates.values()) <= values[-1]
    )
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_sites_under_warning_estimates_high_cardinality_from_stored_daily_sketches(
    spark, tmp_path, out
):
    # Monday covers site IDs [0, 100000) and Tuesday covers [50000, 150000).
    high_wind_df = spark.range(200_000).selectExpr(
        "IF(id < 100000, id, id - 50000) AS location_id",
        "make_timestamp_ntz(2026, 5, IF(id < 100000, 4, 5), 0, 0, 0) AS date",
        "20D AS wind_speed_10m",
    )
    high_wind_df.write.parquet(f"{tmp_path}/{WEATHER.hours_table}.parquet")
    report_df = sketches.approx_sites_under_warning(spark, str(tmp_path), out)
    estimates = [row[-1] for row in collect_sorted(report_df)]
    assert estimates == pytest.approx([100_000, 100_000, 150_000], rel=0.03)
    assert all(out in file for file in report_df.inputFiles())
