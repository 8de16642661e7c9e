"""Parquet-backed tables with exactly-once batch writes.

Each write adds one segment (a Parquet folder). Small segments are compacted as they accumulate, so a stream running
for months leaves only a few dozen to read. A large segment is never rewritten just to absorb small ones.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitflow.sources.commits import BatchId, Commit, CommitLog, Segment
from remitflow.sources.filesystem import FileSystem, unique_name

MERGE_FAN_IN = 8
MIN_FILE_BYTES = 1 << 20
MAX_FILE_BYTES = 256 << 20
# Rows expand to many times their on-disk size in a shuffle or sort, so also cap the row count per sort task.
MAX_SORTED_ROWS = 1_000_000
# Small row groups and pages let a lookup skip most of a sorted file using min/max statistics.
SORTED_FILE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 250,
}


class Table:
    """What append-only and keyed tables share. Opening a table that does not exist fails."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._files = FileSystem(spark, location)
        self.location = self._files.qualified(location)
        self._log = CommitLog(self._files, self.location)
        latest = self._log.latest()
        self.schema = StructType.fromJson(latest.schema)
        self.key = latest.key
        self.sort_by = latest.sort_by

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return CommitLog(FileSystem(spark, location), location).exists()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        initial: str | None = None,
        exist_ok: bool = False,
    ) -> Self:
        """Create a table whose compacted files are sorted by ``sort_by``, which defaults to the key.

        ``initial`` is the location of a table or Parquet files to shallow-clone. Data files are immutable, so
        they are referenced rather than copied, and must be retained until the first compaction.
        """
        commit_log = CommitLog(FileSystem(spark, location), location)
        expected_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        key, sort_by = list(key), list(sort_by or key)
        if not (exist_ok and commit_log.exists()):
            empty = Commit(expected_schema.jsonValue(), key, sort_by)
            commit_log.start(
                _build_initial_commit(empty, FileSystem(spark, initial), initial)
                if initial
                else empty
            )
        table = cls(spark, location)
        if (table.schema, table.key, table.sort_by) != (expected_schema, key, sort_by):
            raise FileExistsError(
                f"the table at {location} has other columns, another key or another order"
            )
        return table

    def version(self) -> int:
        """Return the latest commit number."""
        return self._log.latest().number

    def last_batch(self, writer: str) -> int:
        """Return the last batch number committed by ``writer``, or -1 if there is none."""
        return self._log.latest().last_batch(writer)

    def is_new(self) -> bool:
        """Return whether the table has no segments yet."""
        return not self._log.latest().folders

    def size(self) -> int:
        """Return the size of the latest version in bytes."""
        return self._log.latest().size

    def compact(self, min_change: float = 0) -> None:
        """Compact the table into a few sorted files without blocking readers or writers.

        Scheduled runs can set ``min_change`` to skip compaction while the deltas are below that fraction of the base.
        """
        snapshot = self._log.latest()
        if (
            snapshot.segments
            and snapshot.size >= (1 + min_change) * snapshot.segments[0].size
            and not self._merge(snapshot, 0)
        ):
            raise RuntimeError(
                f"{self.location} was reorganised during the compaction; run it again"
            )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest version: superseded, orphaned or still being written."""
        referenced = set(self._log.latest().folders)
        folders = (
            f"{self.location}/data/{name}"
            for name in self._files.names_in(f"{self.location}/data")
        )
        return [folder for folder in folders if folder not in referenced]

    def _stored_schema(self) -> StructType:
        return self.schema

    def _rewritten(
        self, folders: Sequence[str], size: int, is_full_compaction: bool
    ) -> DataFrame:
        """Return the compacted rows that replace these folders, partitioned by ``_in_ranges``."""
        return self._in_ranges(self._scan(folders), size)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self._stored_schema()
        if not folders:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, rows: DataFrame) -> Segment:
        folder = f"{self.location}/data/{unique_name('rows')}"
        if self.sort_by:
            # Lookups filter on the leading sort column. The other columns only spread a skewed value across files.
            rows.sortWithinPartitions(self.sort_by[0]).write.options(
                **SORTED_FILE_OPTIONS
            ).parquet(folder)
        else:
            rows.write.parquet(folder)
        return Segment(folder, self._files.usage(folder).size)

    def _in_ranges(
        self, rows: DataFrame, size: int, source: DataFrame | None = None
    ) -> DataFrame:
        """Range-partition about ``size`` bytes of rows by the sort columns, or coalesce if the table is unsorted.

        ``source`` is the scan that ``rows`` was derived from. If given, it is counted instead because that is cheaper.
        """
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, math.ceil(size / MIN_FILE_BYTES)
        )
        num_files = max(1, parallelism, math.ceil(size / MAX_FILE_BYTES))
        if self.sort_by and size > parallelism * MIN_FILE_BYTES:
            num_files = max(
                num_files,
                math.ceil(
                    (rows if source is None else source).count() / MAX_SORTED_ROWS
                ),
            )
        return (
            rows.repartitionByRange(num_files, *self.sort_by)
            if self.sort_by
            else rows.coalesce(num_files)
        )

    def _add(self, rows: DataFrame, batch: BatchId | None) -> None:
        """Commit the rows as a new segment, unless the batch has already been committed."""
        if not self._log.latest().holds(batch):
            segment = self._write(rows)
            self._log.commit(
                lambda latest: (
                    None if latest.holds(batch) else latest.with_segment(segment, batch)
                )
            )
            latest = self._log.latest()
            if (
                start := self._first_to_merge(
                    [segment.size for segment in latest.segments]
                )
            ) is not None:
                self._merge(latest, start)

    def _first_to_merge(self, sizes: Sequence[int]) -> int | None:
        """Return the start index of the longest suffix of segments eligible for compaction, or None.

        A suffix needs at least ``MERGE_FAN_IN`` segments, none larger than the rest combined. Each merge therefore
        at least doubles the size of a row's segment, which limits write amplification.
        """
        start_indices = range(len(sizes) - MERGE_FAN_IN + 1)
        return next(
            (
                start
                for start in start_indices
                if 2 * max(sizes[start:]) <= sum(sizes[start:])
            ),
            None,
        )

    def _merge(self, before: Commit, start: int) -> bool:
        """Merge the segments from ``start`` onward into one. Return False on conflict with a concurrent merge."""
        segments = before.segments[start:]
        merged = self._write(
            self._rewritten(
                before.folders[start:], sum(size for _, size in segments), start == 0
            )
        )

        def replace_segments(latest: Commit) -> Commit | None:
            if latest.segments[: len(before.segments)] != before.segments:
                return None
            new_segments = latest.segments[len(before.segments) :]
            return replace(
                latest, segments=[*before.segments[:start], merged, *new_segments]
            )

        return self._log.commit(replace_segments)


class AppendTable(Table):
    """An append-only table, such as one for quarantined records or alerts."""

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append the rows, unless the batch has already been committed."""
        self._add(rows.select(*self.schema.names).to(self.schema), batch)

    def read(self) -> DataFrame:
        return self._scan(self._log.latest().folders)


def _build_initial_commit(
    empty_commit: Commit, files: FileSystem, initial: str
) -> Commit:
    if not files.exists(initial):
        raise FileNotFoundError(f"no table and no Parquet files at {initial}")
    source_log = CommitLog(files, initial)
    if source_log.exists():
        return replace(
            source_log.latest(), number=0, added=None, writers={}, indexes=[]
        )
    return replace(
        empty_commit,
        segments=[Segment(files.qualified(initial), files.usage(initial).size)],
    )
