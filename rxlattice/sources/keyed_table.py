"""Upserts and deletes on plain Parquet, for incrementally maintained results.

Each write adds a directory containing either a snapshot or a change set, bucketed by a hash of
the key. A write is committed once its numbered entry is in ``log``; that entry lists the
directories that make up each bucket at that version. Write cost is therefore proportional to the
changes, an interrupted write leaves the table unchanged, and past writes never need to be listed.
Data directories are immutable and never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rxlattice.functions.columns import all_of
from rxlattice.sources import filesystem
from rxlattice.sources.tables import empty_table

_LABEL_PATTERN = re.compile(r"[\w-]+")


class _LogEntry(NamedTuple):
    """A commit log entry: the directories a write added and each bucket's resulting directories."""

    number: int
    label: str | None
    written: list[str]
    snapshots: list[str | None]
    changes: list[list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per value of ``keys``, compared with null-safe equality.

    A bucket is compacted into a new snapshot after ``max_change_sets`` upserts to it, which keeps
    reads cheap. ``n_buckets`` takes effect only when the table is first written.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    max_change_sets: int = 32
    n_buckets: int = 1

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the latest version, or the version committed with the label ``as_of``."""
        version = self._latest() if as_of is None else self._labelled(as_of)
        return self._read_buckets(version, range(len(version.changes)))

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest version, pruned to the buckets that the keys in ``keys_df`` hash to."""
        version = self._latest()
        buckets = keys_df.select(self._bucket(version)).distinct().collect()
        return self._read_buckets(version, [bucket for bucket, in buckets])

    def changed_by(self, label: str) -> DataFrame:
        """Return the keys written or deleted by the upsert with this label."""
        return self._scan(self._labelled(label).written).select(*self.keys)

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed."""
        return self._find(label) is not None

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        version = self._latest()
        self._write_snapshot(version, df, range(len(version.changes)), label)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key; rows matching ``delete_where`` are deleted.

        For idempotent writes, pass a ``label`` and check :meth:`has` first.
        """
        version = self._latest()
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        version_no = lit(version.number + 1).cast("bigint")
        changes = df.select(
            *self._columns(), version_no.alias("_version"), is_deleted.alias("_deleted")
        )
        bucket_dirs = self._write(version, changes, "changes")
        for bucket, bucket_dir in bucket_dirs.items():
            version.changes[bucket].append(bucket_dir)
        version = self._commit(version, bucket_dirs, label)
        if to_compact := [
            n for n in bucket_dirs if len(version.changes[n]) >= self.max_change_sets
        ]:
            self._write_snapshot(
                version, self._read_buckets(version, to_compact), to_compact, None
            )

    def _columns(self, names: Sequence[str] | None = None) -> list[Column]:
        fields = StructType.fromDDL(self.schema)
        return [col(name).cast(fields[name].dataType) for name in names or fields.names]

    def _bucket(self, version: _LogEntry) -> Column:
        return pmod(xxhash64(*self._columns(self.keys)), len(version.changes))

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _version BIGINT, _deleted BOOLEAN"
        if not dirs:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in dirs)
        )

    def _read_buckets(self, version: _LogEntry, buckets: Sequence[int]) -> DataFrame:
        """Merge snapshots with the latest change per key. Assumes keys are unique in each write."""
        df = self._scan([version.snapshots[n] for n in buckets if version.snapshots[n]])
        if change_dirs := [
            change_dir for n in buckets for change_dir in version.changes[n]
        ]:
            changes = latest_changes = self._scan(change_dirs)
            if any(len(version.changes[n]) > 1 for n in buckets):
                max_version = F.max("_version").over(Window.partitionBy(*self.keys))
                latest_changes = (
                    changes.withColumn("_last", max_version)
                    .filter("_version = _last")
                    .drop("_last")
                )
            join_condition = all_of(
                df[key].eqNullSafe(changes[key]) for key in self.keys
            )
            df = df.join(changes, join_condition, "left_anti").union(
                latest_changes.filter("NOT _deleted")
            )
        return df.drop("_version", "_deleted")

    def _write_snapshot(
        self,
        version: _LogEntry,
        df: DataFrame,
        buckets: Iterable[int],
        label: str | None,
    ) -> None:
        bucket_dirs = self._write(version, df.select(self._columns()), "snapshot")
        for bucket in buckets:
            version.snapshots[bucket], version.changes[bucket] = (
                bucket_dirs.get(bucket),
                [],
            )
        self._commit(version, bucket_dirs, label)

    def _write(
        self, version: _LogEntry, df: DataFrame, write_type: str
    ) -> dict[int, str]:
        """Write the next version's data and return the directory of each non-empty bucket."""
        version_dir = f"{version.number + 1:08d}-{uuid.uuid4().hex[:8]}.{write_type}"
        df = df.withColumn("key_bucket", self._bucket(version))
        if len(version.changes) > 1:
            df = df.hint("rebalance", "key_bucket")
        df.write.partitionBy("key_bucket").parquet(f"{self.path}/{version_dir}")
        names = filesystem.list_names(self.spark, f"{self.path}/{version_dir}")
        return {
            int(name.split("=")[1]): f"{version_dir}/{name}"
            for name in names
            if "=" in name
        }

    def _commit(
        self, version: _LogEntry, bucket_dirs: dict[int, str], label: str | None
    ) -> _LogEntry:
        version_no = version.number + 1
        version = version._replace(
            number=version_no, label=label, written=list(bucket_dirs.values())
        )
        if label is not None and str(version_no) not in self._attempts(label):
            filesystem.write_text_atomically(
                self.spark, f"{self.path}/labels/{label}/{version_no}", ""
            )
        filesystem.write_text_atomically(
            self.spark, self._entry_path(version_no), json.dumps(version._asdict())
        )
        return version

    def _entry_path(self, version_no: int) -> str:
        return f"{self.path}/log/{version_no:08d}.json"

    def _is_logged(self, version_no: int) -> bool:
        return filesystem.exists(self.spark, self._entry_path(version_no))

    def _version(self, version_no: int) -> _LogEntry:
        if version_no == 0:
            empty_changes = [[] for _ in range(self.n_buckets)]
            return _LogEntry(0, None, [], [None] * self.n_buckets, empty_changes)
        return _LogEntry(
            **json.loads(filesystem.read_text(self.spark, self._entry_path(version_no)))
        )

    def _latest(self) -> _LogEntry:
        """Find the latest log entry by exponential search, relying on gapless version numbers."""
        version_no, step = 0, 1
        while self._is_logged(version_no + step):
            version_no, step = version_no + step, 2 * step
        while step := step // 2:
            version_no += step * self._is_logged(version_no + step)
        return self._version(version_no)

    def _attempts(self, label: str) -> list[str]:
        """Return the version numbers of all commit attempts with this label."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        names = filesystem.list_names(self.spark, f"{self.path}/labels/{label}")
        return list(filter(str.isdigit, names))

    def _find(self, label: str) -> _LogEntry | None:
        version_numbers = sorted(map(int, self._attempts(label)), reverse=True)
        versions = map(self._version, filter(self._is_logged, version_numbers))
        return next((version for version in versions if version.label == label), None)

    def _labelled(self, label: str) -> _LogEntry:
        if version := self._find(label):
            return version
        raise KeyError(f"{self.path} has no completed write labelled {label!r}")
