"""Parquet tables with atomic commits, where write cost is proportional to the size of the change.

Spark's overwrite deletes before it writes, and its append is not idempotent on replay.
Here each write goes to a new folder, ``commit-<first batch>-<last batch>-<id>``, visible only once
Spark has written its ``_SUCCESS`` marker. It supersedes the commits within its batch range.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from envspark import filesystem
from envspark.functions.clock import week_of

COMPACTED_AT_ONCE = 8


@dataclass(frozen=True)
class Partitioning:
    """A time-based partition spec: ``period`` maps the timestamp in ``column`` to a partition date."""

    name: str
    column: str
    period: Callable[[str], Column] = week_of

    def values_in(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The date range bounds their number."""
        return {
            str(day)
            for (day,) in df.select(self.period(self.column)).distinct().collect()
        }


BY_FORECAST_WEEK = Partitioning("week", "valid_at")
BY_RUN_WEEK = Partitioning("run_week", "run_at")


class Commit(NamedTuple):
    """A folder containing the rows of batches ``first`` through ``last``."""

    first: int
    last: int
    name: str

    def supersedes(self, other: Commit) -> bool:
        return (
            self.first <= other.first
            and other.last <= self.last
            and self[:2] != other[:2]
        )


@dataclass
class CommittedTable:
    """A table written in numbered batches. It assumes a single writer and caches the commit list.

    To upsert rows, append the changes and provide a ``resolve`` function that reduces any set of
    changes to those still in effect. It is applied on read and during compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    resolve: Callable[[DataFrame], DataFrame] | None = None
    _own: set[Commit] = field(default_factory=set, init=False)

    @cached_property
    def commits(self) -> list[Commit]:
        """The completed commits that have not been superseded, oldest first."""
        active_commits: list[Commit] = []
        for commit in sorted(
            self._listed(), key=lambda commit: (commit.first, -commit.last)
        ):
            is_superseded = active_commits and active_commits[-1].supersedes(commit)
            if not is_superseded and filesystem.find(
                self.spark, self._folder(commit), "_SUCCESS"
            ):
                active_commits.append(commit)
        return active_commits

    def next_batch(self) -> int:
        """Return the batch number following the last committed batch."""
        return self.commits[-1].last + 1 if self.commits else 1

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return any(commit.first <= batch <= commit.last for commit in self.commits)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._resolved(self._scan(self.commits, partitions))

    def changes(self, batch: int | None = None) -> DataFrame:
        """Read the rows without applying ``resolve``, from all batches or one uncompacted batch."""
        return self._scan(
            [c for c in self.commits if batch is None or c.first == batch == c.last]
        )

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows to the last batch or a later one, defaulting to the next batch."""
        batch = self.next_batch() if batch is None else batch
        self._commit(df, batch, batch)

    def append_once(self, df: DataFrame, batch: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if not self.has_batch(batch):
            self.append(df, batch)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        self.expire()
        self._commit(df, 0, self.next_batch())

    def compact(self) -> None:
        """Compact the latest commits whenever enough of them span a similar number of batches.

        This keeps both the active commit count and write amplification logarithmic in the number
        of batches. Superseded commits stay readable until the next call.
        """
        self.expire()
        while len(candidates := self.commits[-COMPACTED_AT_ONCE:]) == COMPACTED_AT_ONCE:
            if (
                candidates[0].last - candidates[0].first
                > candidates[-1].last - candidates[-1].first
            ):
                return
            self._commit(
                self._resolved(self._scan(candidates)),
                candidates[0].first,
                candidates[-1].last,
            )

    def expire(self) -> None:
        """Remove the superseded commits written by this instance."""
        for commit in self._own.difference(self.commits):
            filesystem.remove(self.spark, self._folder(commit))
            self._own.remove(commit)

    def superseded(self) -> list[str]:
        """List the superseded or incomplete commit folders, for the table's owner to remove."""
        return sorted(map(self._folder, set(self._listed()).difference(self.commits)))

    def _listed(self) -> list[Commit]:
        names = (
            path.split("/")[-1]
            for path in filesystem.find(self.spark, self.path, "commit-*")
        )
        return [Commit(*map(int, name.split("-")[1:3]), name) for name in names]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _resolved(self, changes_df: DataFrame) -> DataFrame:
        return (
            self.resolve(changes_df).select(*self.schema.names)
            if self.resolve
            else changes_df
        )

    def _scan(
        self, commits: list[Commit], partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = list(map(self._folder, commits))
        if self.partitioning:
            pattern = f"{self.partitioning.name}=*"
            paths = [
                leaf
                for path in paths
                for leaf in filesystem.find(self.spark, path, pattern)
            ]
            paths = [
                p
                for p in paths
                if partitions is None or p.rpartition("=")[2] in partitions
            ]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
        return df if paths else df.limit(0)

    def _commit(self, df: DataFrame, first_batch: int, last_batch: int) -> None:
        commit = Commit(
            first_batch,
            last_batch,
            f"commit-{first_batch:08d}-{last_batch:08d}-{uuid4().hex}",
        )
        retained_commits = [
            other for other in self.commits if not commit.supersedes(other)
        ]
        df = df.select(*self.schema.names)
        writer = df.write
        if spec := self.partitioning:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            # Sorting lets readers skip row groups outside the requested time range.
            rebalanced_df = df.withColumn(spec.name, spec.period(spec.column)).hint(
                "rebalance", spec.name
            )
            writer = rebalanced_df.sortWithinPartitions(
                spec.name, spec.column
            ).write.partitionBy(spec.name)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(commit))
        self.commits = [*retained_commits, commit]
        self._own.add(commit)
