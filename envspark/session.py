"""Spark session setup for these jobs. The settings affect only performance, not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split partitions skewed by a high-volume site, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs milliseconds per column, which adds up on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch needs more generated classes than the default 100, and would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "envspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with the given config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Keys without the `spark.` prefix are file system options, such as credentials.
        if not key.startswith("spark.") or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where every task runs in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
