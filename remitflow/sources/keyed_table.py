"""An upsert table with one row per key and last-write-wins semantics, ordered by commit.

Writes append row versions, and reads select the latest version per key (merge-on-read). The base segment is never
deduplicated: it is scanned with filter and projection pushdown, then anti-joined with the keys in the delta segments.
If there are too many keys to broadcast, a key filter splits the base into two scans: rows that cannot match bypass
the join, and only the remaining candidates are joined.
A write triggers compaction when the deltas outgrow the base, or are numerous and reach a set fraction of its size.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from remitflow.operators.joins import join_summary, semi_join, anti_join
from remitflow.operators.key_filter import split_by_key_filter
from remitflow.operators.ranking import max_row_per_key
from remitflow.sources.commits import BatchId, Commit
from remitflow.sources.tables import MERGE_FAN_IN, MIN_FILE_BYTES, Table

# Changelog column: -1 marks a row's before image and +1 its after image.
SIGN = "sign"
COMPACT_AT_SHARE = 0.25
# A few delta segments below this total size add negligible read overhead.
NEGLIGIBLE_BYTES = 16 << 20
# Spark broadcasts segments up to this size, so joining them needs no key pre-filter.
PLAIN_JOIN_BYTES = 4 << 20
# Maximum number of distinct values a lookup pushes down to the Parquet reader, which reads one page per value.
MAX_PUSHED_KEYS = 16_384
# Spark expands each IN list into a chain of comparisons, so cap its length to limit the expression depth.
KEYS_PER_LIST = 256

_BOOKKEEPING = [
    StructField("_deleted", BooleanType()),
    StructField("_written_by", StringType()),
]


def build_signed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Build a changelog that retracts the old rows (-1) and inserts the new rows (+1)."""
    return old.withColumn(SIGN, F.lit(-1)).unionByName(new.withColumn(SIGN, F.lit(1)))


class KeyedTable(Table):
    """A table whose upserts replace entire rows. Writes that supply a batch ID are idempotent."""

    def upsert(
        self,
        rows: DataFrame,
        order: Sequence[str] = (),
        written_by: str | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Deduplicate and upsert by key, keeping the greatest row by ``order`` and breaking ties by value."""
        self.put(self._winners(rows, order), written_by, batch)

    def put(
        self,
        rows: DataFrame,
        written_by: str | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Upsert rows without a shuffle. Their keys must already be unique."""
        self._add(rows.withColumn("_written_by", F.lit(written_by)), batch)

    def apply_changes(self, changes: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert rows with sign +1 and delete keys that appear only with sign -1."""
        self._add(
            self._winners(changes, [SIGN]).withColumn("_deleted", F.col(SIGN) < 0),
            batch,
        )

    def fill(self, rows: DataFrame, size: int, batch: BatchId | None = None) -> None:
        """Sort and bulk-load rows into a new table. Keys must be unique; ``size`` is the estimated size in bytes."""
        base_segment = self._write(
            self._in_ranges(rows.select(*self.schema.names).to(self.schema), size)
        )

        def add_base_segment(latest: Commit) -> Commit:
            if latest.segments:
                raise FileExistsError(f"{self.location} holds rows already")
            return latest.with_segment(base_segment, batch)

        self._log.commit(add_base_segment)

    def read(
        self,
        version: int | None = None,
        provenance: bool = False,
        keys: Column | None = None,
    ) -> DataFrame:
        """Return a snapshot at ``version`` (the latest by default), unaffected by later writes.

        ``provenance`` adds the ``written_by`` column. ``keys`` is a predicate on key columns, applied to every scan.
        """
        commit = self._commit(version)
        folders = commit.folders

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else df.filter(keys)

        snapshot = filter_by_keys(self._scan(folders[:1]))
        if len(folders) > 1:
            deltas = filter_by_keys(self._versions(folders[1:]))
            snapshot = self._untouched(snapshot, deltas, commit).unionByName(
                self._newest(deltas, folders[1:])
            )
        provenance_cols = (
            [F.col("_written_by").alias("written_by")] if provenance else []
        )
        return snapshot.filter(_is_live()).select(*self.schema.names, *provenance_cols)

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which contains some or all of the key columns."""
        commit = self._commit(version)
        latest_rows = self._newest(self._versions_of(keys, commit), commit.folders)
        return latest_rows.filter(_is_live()).select(*self.schema.names)

    def changes_between(self, first: int, last: int) -> DataFrame:
        """Return signed before and after images for all keys written between two versions."""
        changes = self.outcomes_between(first, last)
        return build_signed_changes(
            self.lookup(changes.select(*self.key), first),
            changes.filter(F.col(SIGN) > 0),
        )

    def outcomes_between(self, first: int, last: int) -> DataFrame:
        """Return the latest change per key between two versions: an upsert (+1) or a delete (-1).

        This is sufficient to update a replica, and reads only the segments added between the versions.
        """
        folders = self._added_between(first, last)
        changes = self._newest(self._versions(folders), folders)
        return changes.select(
            *self.schema.names, F.when(_is_live(), 1).otherwise(-1).alias(SIGN)
        )

    def follow(self, source: "KeyedTable") -> None:
        """Sync this replica, which holds a subset of the source's columns, to the source's latest version."""
        synced_version = self.last_batch(source.location)
        source_version = source.version()
        if source._added_between(synced_version, source_version):
            # The changes are already deduplicated by key, so no shuffle is needed.
            changes = source.outcomes_between(synced_version, source_version)
            self._add(
                changes.withColumn("_deleted", F.col(SIGN) < 0),
                BatchId(source.location, source_version),
            )

    def indexes(self) -> list[str]:
        """Return the locations of the secondary indexes that are updated on every write."""
        return self._log.latest().indexes

    def add_index(self, location: str) -> None:
        if location not in self.indexes():
            self._log.commit(
                lambda latest: replace(latest, indexes=[*latest.indexes, location])
            )

    def drop_index(self, location: str) -> None:
        """Unregister an index so it is no longer updated or queried. Its files are not deleted."""
        dropped = self._files.qualified(location)
        self._log.commit(
            lambda latest: replace(
                latest, indexes=[path for path in latest.indexes if path != dropped]
            )
        )

    def _commit(self, version: int | None) -> Commit:
        return self._log.latest() if version is None else self._log.read(version)

    def _add(self, rows: DataFrame, batch: BatchId | None) -> None:
        super()._add(rows.to(self._stored_schema()), batch)
        for location in self.indexes():
            KeyedTable(self.spark, location).follow(self)

    def _first_to_merge(self, sizes: Sequence[int]) -> int | None:
        base, *deltas = sizes
        # A few deltas add only their own size to a read, which is cheaper than sorting a larger base.
        meets_threshold = (
            sum(deltas) >= max(NEGLIGIBLE_BYTES, base) or len(deltas) >= MERGE_FAN_IN
        )
        return (
            0
            if meets_threshold and sum(deltas) >= COMPACT_AT_SHARE * base
            else super()._first_to_merge(sizes)
        )

    def _added_between(self, first: int, last: int) -> list[str]:
        commits = (self._log.read(version) for version in range(first + 1, last + 1))
        return [commit.added for commit in commits if commit.added]

    def _winners(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        value_cols = [
            name for name in self.schema.names if name not in (*self.key, *order)
        ]
        return max_row_per_key(rows, self.key, [*order, *value_cols])

    def _untouched(
        self, base: DataFrame, deltas: DataFrame, commit: Commit
    ) -> DataFrame:
        """Return the base rows whose keys do not appear in the deltas."""
        if commit.size - commit.segments[0].size <= PLAIN_JOIN_BYTES:
            return anti_join(base, deltas, self.key)
        candidates, unmatched = split_by_key_filter(base, deltas, self.key)
        flagged = join_summary(
            candidates,
            deltas.select(*self.key, F.lit(True).alias("_replaced")),
            self.key,
            "left",
        )
        return unmatched.unionByName(
            flagged.filter(F.isnull("_replaced")).drop("_replaced")
        )

    def _versions_of(self, keys: DataFrame, commit: Commit) -> DataFrame:
        """Return all stored row versions for ``keys``. Large tables are pre-filtered at scan time."""
        versions = self._versions(commit.folders)
        if (
            commit.size > MIN_FILE_BYTES
            and (predicate := self._may_match(keys)) is not None
        ):
            versions = versions.filter(predicate)
        elif commit.size > PLAIN_JOIN_BYTES:
            return join_summary(
                split_by_key_filter(versions, keys, keys.columns).candidates,
                keys.distinct(),
                keys.columns,
            )
        return semi_join(versions, keys.distinct(), keys.columns)

    def _may_match(self, keys: DataFrame) -> Column | None:
        """Build a page-skipping predicate that retains all rows matching ``keys``. Return None for too many keys."""
        leading_col = next(
            name for name in (*self.sort_by, *self.key) if name in keys.columns
        )
        values = [
            row[0]
            for row in keys.select(leading_col)
            .distinct()
            .orderBy(leading_col)
            .take(MAX_PUSHED_KEYS + 1)
        ]
        if len(values) > MAX_PUSHED_KEYS:
            return None
        chunks = batched(
            (value for value in values if value is not None), KEYS_PER_LIST
        )
        return reduce(
            or_,
            (F.col(leading_col).isin(*chunk) for chunk in chunks),
            F.isnull(leading_col) & F.lit(None in values),
        )

    def _versions(self, folders: Sequence[str]) -> DataFrame:
        """Read all row versions. For multiple folders, add each row's folder position as ``_turn``."""
        versions = self._scan(folders)
        if len(folders) <= 1:
            return versions
        source_folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        folder_names = F.lit([folder.rpartition("/")[2] for folder in folders])
        return versions.withColumn(
            "_turn", F.array_position(folder_names, source_folder)
        )

    def _newest(self, versions: DataFrame, folders: Sequence[str]) -> DataFrame:
        # Keys are unique within a segment, so even a hot key has only a few rows in its window partition.
        if len(folders) <= 1:
            return versions
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_turn"))
        )
        return (
            versions.withColumn("_age", row_number)
            .filter(F.col("_age") == 1)
            .drop("_age", "_turn")
        )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, *_BOOKKEEPING])

    def _rewritten(
        self, folders: Sequence[str], size: int, is_full_compaction: bool
    ) -> DataFrame:
        versions = self._versions(folders)
        if self.sort_by == self.key:
            # Range partitioning co-locates each key's versions, so deduplication reuses the same shuffle.
            latest_rows = self._newest(self._in_ranges(versions, size), folders)
        else:
            latest_rows = self._in_ranges(
                self._newest(versions, folders), size, versions
            )
        # Tombstones must be retained while another segment may still hold an older version of the row.
        return latest_rows.filter(_is_live()) if is_full_compaction else latest_rows


def _is_live() -> Column:
    return ~F.coalesce("_deleted", F.lit(False))
