"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path.

    The catalog would otherwise resolve a relative path against its warehouse directory.
    """
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List paths under ``directory`` that match a glob pattern; empty if it doesn't exist."""
    fs, path = _get_filesystem_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, file_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, path = _get_filesystem_and_path(spark, directory)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, location: str) -> None:
    """Mark a path created by this application for deletion when the application exits."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
