"""Shared SparkSession and test data fixtures."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from envspark.session import build_session
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST, to expose any reliance on the session time zone."""
    session = build_session(
        "envspark tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def no_real_services(monkeypatch) -> None:
    """Unset database and feed environment variables so tests don't connect to real services."""
    for variable in list(os.environ):
        if variable.startswith("DB_") or "FEED_" in variable:
            monkeypatch.delenv(variable)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the current test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings) -> None:
    """Disable AQE partition coalescing so small inputs still span several tasks after a shuffle."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    """Lower the per-task row limit so small inputs reach it, and return the new limit."""
    monkeypatch.setattr("envspark.operators.skew.ROWS_PER_TASK", 100, raising=False)
    return 100


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as 'sf0.01' to its sample data folder."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample_dir(sample_data) -> str:
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def data(tmp_path) -> Callable[..., str]:
    """Return a function that appends rows to this test's input tables and returns their folder."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def logs(caplog) -> pytest.LogCaptureFixture:
    caplog.set_level(logging.INFO, logger="envspark")
    return caplog
