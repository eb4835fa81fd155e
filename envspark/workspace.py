"""Storage for job outputs and intermediate results, and concurrent execution of independent steps.

Data is written to the shared folder set by ``spark.checkpoint.dir``, so everything a job
depends on survives executor loss.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from envspark import filesystem
from envspark.errors import ConfigurationError
from envspark.functions.expressions import alias_columns
from envspark.session import is_single_process

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    If none is configured, a single-process session gets a temporary folder that is deleted on
    exit. Any other session raises ``ConfigurationError``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_process(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="envspark-")
        filesystem.delete_on_exit(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the qualified ``output_dir``, defaulting to a unique path in the checkpoint folder."""
    folder = (
        output_dir or f"{get_checkpoint_folder(spark)}/envspark/output-{uuid4().hex}"
    )
    log.info("Outputs go to %s", folder)
    return filesystem.qualify_path(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, for results that are reread in full."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    This costs more than a :func:`checkpoint`, but gives Spark the actual data size instead of
    an estimate. Prefer it for join inputs, and especially for iterative algorithms.
    """
    path, scratch_df = _write_scratch(rows)
    filesystem.delete_on_exit(rows.sparkSession, path)
    return scratch_df


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a scratch table that is deleted when the block exits.

    Use this instead of :func:`write_scratch_table` in applications that run indefinitely.
    """
    path, scratch_df = _write_scratch(rows)
    try:
        yield scratch_df
    finally:
        filesystem.remove(rows.sparkSession, path)


class AppendableScratchTable:
    """A scratch table (see :func:`write_scratch_table`) written incrementally and read in one scan."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them materialized. All appends must have the same schema."""
        path, scratch_df = _write_scratch(rows)
        filesystem.delete_on_exit(self._spark, path)
        self._paths.append(path)
        self._schema = scratch_df.schema
        return scratch_df

    def read(self) -> DataFrame:
        """Return all rows appended so far. Requires at least one prior call to :meth:`add`."""
        return self._spark.read.schema(self._schema).parquet(*self._paths)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as that write finishes.

    Spark otherwise keeps them until garbage collection, so disk usage would grow with each step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on the returned DataFrame."""
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that a small write doesn't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _write_scratch(rows: DataFrame) -> tuple[str, DataFrame]:
    spark = rows.sparkSession
    path = f"{get_checkpoint_folder(spark)}/envspark/scratch-{uuid4().hex}"
    with freeing_shuffles(spark):
        rows.write.parquet(path)
    return path, spark.read.schema(rows.schema).parquet(path)
