"""Keyed Parquet tables with atomic commits and no dependency on a table format.

Spark cannot overwrite a directory it is reading from, and a failed overwrite loses the old data.
Every change is therefore a regular Spark write to a new ``commit=N`` directory, committed by a small
manifest that lists the table's live directories. An interrupted write has no manifest and is never
read. Nothing is deleted; :meth:`Table.superseded` lists the paths that retention tooling can remove.
A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, filterfalse
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from featureloom import schemas
from featureloom.operators.rows import (
    get_latest_per_key,
    create_literal_df,
    union_by_name,
)
from featureloom.sources.files import Location

_COMMIT_COLUMN = "commit"
_MANIFEST_FILE = "_manifest.json"
_LATEST_COMMIT_FILE = "_newest"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small caller-defined JSON values, such as a counter, that are committed atomically with a write.
CommitMetadata = Mapping[str, Any]
# Dates or bucket IDs, formatted by ``format_partition_value``.
PartitionValues = set[str]


class BatchId(NamedTuple):
    """Identifies a stream's micro-batch so that a table can detect replays."""

    stream: str
    number: int


class DatePartitioning(NamedTuple):
    """Partitions by ``column``, the UTC date of the ``source`` timestamp."""

    column: str
    source: str
    kind = DateType()

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the date partition column to ``df``."""
        return df.withColumn(self.column, F.col(self.source).cast("date"))


class HashPartitioning(NamedTuple):
    """Partitions by ``column``, the hash of ``source`` modulo ``number`` buckets."""

    column: str
    source: str
    number: int
    kind = schemas.COUNT

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the bucket partition column to ``df``."""
        return df.withColumn(
            self.column, F.pmod(F.xxhash64(self.source), F.lit(self.number))
        )

    def holding(self, df: DataFrame) -> Column:
        """Return a partition filter for the buckets that the rows of ``df`` hash to."""
        return F.col(self.column).isin(
            self.add_to(df).agg(F.collect_set(self.column)).collect()[0][0]
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key and storage layout.

    Attributes:
        schema: The table schema.
        key: The non-null primary key columns; empty for an append-only table.
        precedence: Ordering columns for deduplication. The highest row per key is kept; the latest write breaks ties.
        parts: The partitioning scheme, if any.
        cluster: The sort order within files, which lets filters skip row groups.
        max_appends: The number of uncompacted appends allowed before the next append triggers compaction.
    """

    schema: StructType
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    parts: DatePartitioning | HashPartitioning | None = None
    cluster: Sequence[str] = ()
    max_appends: int = 16

    @property
    def key_fixes_part(self) -> bool:
        """Whether the table is partitioned and a row's key determines its partition."""
        return self.parts is not None and self.parts.source in self.key


@dataclass(frozen=True)
class _Manifest:
    """The state of a table as of ``commit``.

    Attributes:
        settled: Base directories, with one row per key.
        appended: Delta directories that have not been compacted yet.
        contested: Dirty partitions, which contain delta rows or base rows that those may replace.
        batches: The last committed batch number for each stream.
        notes: Caller-defined commit metadata.
    """

    commit: str | None = None
    settled: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    contested: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write is aborted because another writer modified the table."""


def format_partition_value(value: object) -> str:
    """Format a date or bucket ID as Spark does in partition directory names."""
    return _NULL_PARTITION if value is None else str(value)


def _format_commit_name(number: int) -> str:
    return f"{_COMMIT_COLUMN}={number:010d}"


def _parse_commit_number(commit: str) -> int:
    return int(commit.partition("=")[2])


def _parse_commit_name(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``commit=N/column=value``, or return ``''`` for an unpartitioned directory."""
    return folder.partition("/")[2].partition("=")[2]


def _exclude_partitions(folders: Iterable[str], partitions: Iterable[str]) -> list[str]:
    excluded = set(partitions)
    return [
        folder for folder in folders if _parse_partition_value(folder) not in excluded
    ]


class Table:
    """A merge-on-read Parquet table at ``location``. It reads as empty until the first commit."""

    def __init__(self, location: Location, spec: TableSpec) -> None:
        self.location = location
        self.layout = spec

    def stored(self, since_version: str | None = None) -> DataFrame:
        """Return all stored rows, including duplicates that compaction would remove.

        If ``since_version`` is an earlier :meth:`version`, return only the rows written or rewritten after it.
        """
        manifest = self._manifest()
        folders = [
            folder
            for folder in manifest.settled + manifest.appended
            if _parse_commit_name(folder) > (since_version or "")
        ]
        return self._scan(folders).drop(_COMMIT_COLUMN)

    def current(self) -> DataFrame:
        """Return the highest-precedence row per key. Partitions unaffected by appends are read without a join."""
        manifest = self._manifest()
        clean_folders = _exclude_partitions(manifest.settled, manifest.contested)
        if not manifest.appended:
            return self._scan(manifest.settled).drop(_COMMIT_COLUMN)
        merged_df = self._resolve(manifest)
        return (
            union_by_name(merged_df, self._scan(clean_folders).drop(_COMMIT_COLUMN))
            if clean_folders
            else merged_df
        )

    def contest(self) -> tuple[DataFrame, DataFrame, list[str]]:
        """Split :meth:`current` into ``(dirty partition rows, clean partition rows, clean partition values)``."""
        manifest = self._manifest()
        clean_folders = _exclude_partitions(manifest.settled, manifest.contested)
        return (
            self._resolve(manifest),
            self._scan(clean_folders).drop(_COMMIT_COLUMN),
            list(map(_parse_partition_value, clean_folders)),
        )

    def version(self) -> str | None:
        """Return the name of the latest completed commit, if any."""
        commits_desc = map(_format_commit_name, range(self._last_begun(), 0, -1))
        return next(
            (
                commit
                for commit in commits_desc
                if (self.location / commit / _MANIFEST_FILE).exists()
            ),
            None,
        )

    def notes(self) -> CommitMetadata:
        """Return the merged metadata of all commits, with the latest value for each key."""
        return self._manifest().notes

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self.version() is not None

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return not self.exists() or self.stored().isEmpty()

    def is_compact(self) -> bool:
        """Return whether the table has no appends pending :meth:`compact`."""
        return not self._manifest().appended

    def has_taken(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return (
            batch is not None
            and self._manifest().batches.get(batch.stream, -1) >= batch.number
        )

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: CommitMetadata | None = None,
        touched: PartitionValues | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. For a replayed ``batch``, return ``df`` without writing.

        Affected partitions are found by scanning the stored keys, unless the caller passes them as ``touched``.
        For each key, ``touched`` must include the partitions of its highest-precedence new row and its current row.
        """
        if self.has_taken(batch):
            return df
        manifest = self._manifest()
        if (
            len(set(map(_parse_commit_name, manifest.appended)))
            >= self.layout.max_appends
        ):
            self.compact()
            manifest = self._manifest()
        commit, new_folders = self._write(df, in_parts=self.layout.key_fixes_part)
        dirty_partitions = sorted(
            {
                *manifest.contested,
                *(touched or self._parts_touched(manifest, new_folders)),
            }
        )
        self._publish(
            commit,
            replace(
                manifest,
                appended=manifest.appended + new_folders,
                contested=dirty_partitions,
            ),
            batch,
            notes,
        )
        return self._scan(new_folders).drop(_COMMIT_COLUMN)

    def upsert(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        touched: PartitionValues | None = None,
    ) -> None:
        """Upsert ``df`` by key. Only the new rows are written; duplicates are resolved on read."""
        if not self.layout.key:
            raise ValueError(f"{self.location.path} has no key to upsert by")
        self.append(df, batch, touched=touched)

    def overwrite(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table with ``df``, which must have unique keys. A replayed ``batch`` is skipped."""
        if self.has_taken(batch):
            return
        manifest = self._manifest()
        commit, new_folders = self._write(df)
        self._publish(
            commit,
            replace(manifest, settled=new_folders, appended=[], contested=[]),
            batch,
            notes,
        )

    def overwrite_parts(
        self, df: DataFrame, *, distinct_keys: bool, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and return the written rows."""
        manifest = self._manifest()
        commit, new_folders = self._write(df)
        partitions = set(map(_parse_partition_value, new_folders))
        base_folders = _exclude_partitions(manifest.settled, partitions) + (
            new_folders if distinct_keys else []
        )
        delta_folders = _exclude_partitions(manifest.appended, partitions) + (
            [] if distinct_keys else new_folders
        )
        dirty_partitions = sorted(set(map(_parse_partition_value, delta_folders)))
        self._publish(
            commit,
            replace(
                manifest,
                settled=base_folders,
                appended=delta_folders,
                contested=dirty_partitions,
            ),
            notes=notes,
        )
        return self._scan(new_folders).drop(_COMMIT_COLUMN)

    def compact(self, *, settled_can_win: bool = True) -> None:
        """Deduplicate the stored rows by key, rewriting only the partitions affected by appends.

        For a table without a key, this only rewrites the appended rows into their partitions. If every appended key
        is known to take precedence over its base row, pass ``settled_can_win=False`` to save a scan of those partitions.
        """
        manifest = self._manifest()
        if manifest.appended:
            commit, new_folders = self._write(self._resolve(manifest, settled_can_win))
            base_folders = (
                _exclude_partitions(manifest.settled, manifest.contested) + new_folders
            )
            self._publish(
                commit,
                replace(manifest, settled=base_folders, appended=[], contested=[]),
            )

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced directories, which can be deleted once active readers finish."""
        manifest = self._manifest()
        live_folders = set(manifest.settled + manifest.appended)
        live_commits = set(map(_parse_commit_name, live_folders))
        older_commits = [
            commit
            for commit in self.location.names(f"{_COMMIT_COLUMN}=")
            if commit < (manifest.commit or "")
        ]
        folders = chain.from_iterable(
            self._part_folders(commit) if commit in live_commits else [commit]
            for commit in older_commits
        )
        return [
            (self.location / folder).path
            for folder in folders
            if folder not in live_folders
        ]

    def _parts_touched(self, manifest: _Manifest, new_folders: list[str]) -> set[str]:
        """Return the partitions of the rows in ``new_folders`` and of the base rows they may replace."""
        partitioning = self.layout.parts
        key_columns = list(self.layout.key)
        clean_folders = _exclude_partitions(manifest.settled, manifest.contested)
        if not key_columns:
            return set()
        if partitioning is None or self.layout.key_fixes_part or not clean_folders:
            return set(map(_parse_partition_value, new_folders))
        # Hashes are cheaper to shuffle than keys, and a collision only marks an extra partition as dirty.
        projection = [F.xxhash64(*key_columns).alias("key_hash"), partitioning.column]
        new_df = self._scan(new_folders).select(projection)
        matched_df = (
            self._scan(clean_folders)
            .select(projection)
            .join(new_df.select("key_hash"), "key_hash", "semi")
        )
        return {
            format_partition_value(value)
            for (value,) in union_by_name(new_df, matched_df)
            .select(partitioning.column)
            .distinct()
            .collect()
        }

    @staticmethod
    def _contested_folders(manifest: _Manifest) -> list[str]:
        return sorted(
            set(manifest.settled)
            - set(_exclude_partitions(manifest.settled, manifest.contested))
        )

    def _resolve(self, manifest: _Manifest, settled_can_win: bool = True) -> DataFrame:
        """Merge base and delta rows in the dirty partitions. Only appended keys are ranked; other rows skip the sort."""
        key_columns = list(self.layout.key)
        order_columns = [*self.layout.precedence, _COMMIT_COLUMN]
        delta_df = self._scan(manifest.appended)
        base_folders = self._contested_folders(manifest)
        if not key_columns:
            return delta_df.drop(_COMMIT_COLUMN)
        if not base_folders:
            return get_latest_per_key(delta_df, key_columns, order_columns).drop(
                _COMMIT_COLUMN
            )
        base_df = self._scan(base_folders)
        delta_keys = delta_df.select(key_columns).distinct()
        # A base row whose precedence columns are all null is replaced by any later write, so it need not be ranked.
        has_precedence = (
            " OR ".join(f"{name} IS NOT NULL" for name in self.layout.precedence)
            or "false"
        )
        candidates_df = (
            union_by_name(
                delta_df,
                base_df.filter(has_precedence).join(delta_keys, key_columns, "semi"),
            )
            if settled_can_win
            else delta_df
        )
        return union_by_name(
            get_latest_per_key(candidates_df, key_columns, order_columns),
            base_df.join(delta_keys, key_columns, "anti"),
        ).drop(_COMMIT_COLUMN)

    def _scan(self, folders: list[str]) -> DataFrame:
        partitioning = self.layout.parts
        schema = schemas.build_schema(
            self.layout.schema, **{_COMMIT_COLUMN: schemas.COUNT}
        )
        if partitioning is None:
            return self._read(folders, schema)
        partitioned_df = self._read(
            list(filter(_parse_partition_value, folders)),
            schemas.build_schema(schema, **{partitioning.column: partitioning.kind}),
        )
        unpartitioned_folders = list(filterfalse(_parse_partition_value, folders))
        return (
            union_by_name(
                partitioned_df,
                partitioning.add_to(self._read(unpartitioned_folders, schema)),
            )
            if unpartitioned_folders
            else partitioned_df
        )

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.location.spark, [], schema)
        reader = self.location.spark.read.schema(schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*((self.location / folder).path for folder in folders))

    def _write(self, df: DataFrame, in_parts: bool = True) -> tuple[str, list[str]]:
        """Write ``df`` to a new commit directory and return the commit name and its data directories."""
        commit = _format_commit_name(self._last_begun() + 1)
        partitioning = self.layout.parts
        target = self.location / commit
        df = df.selectExpr(*self.layout.schema.names).to(self.layout.schema)
        if partitioning is None or not in_parts:
            sorted_df = (
                df.sortWithinPartitions(*self.layout.cluster)
                if self.layout.cluster
                else df
            )
            sorted_df.write.parquet(target.path)
            return commit, [commit]
        # Rebalance to coalesce small partitions into few files and split skewed ones across tasks.
        (
            partitioning.add_to(df)
            .hint("rebalance", partitioning.column)
            .sortWithinPartitions(partitioning.column, *self.layout.cluster)
            .write.partitionBy(partitioning.column)
            .parquet(target.path)
        )
        return commit, self._part_folders(commit)

    def _part_folders(self, commit: str) -> list[str]:
        return [
            f"{commit}/{name}"
            for name in (self.location / commit).names()
            if "=" in name
        ]

    def _last_begun(self) -> int:
        """Return the number of the last started commit. A possibly stale pointer file avoids listing all commits."""
        commit_number = (self.location / _LATEST_COMMIT_FILE).read_number()
        if commit_number is None:
            commit_number = max(
                map(_parse_commit_number, self.location.names(f"{_COMMIT_COLUMN}=")),
                default=0,
            )
        while (self.location / _format_commit_name(commit_number + 1)).exists():
            commit_number += 1
        return commit_number

    def _manifest(self) -> _Manifest:
        commit = self.version()
        if commit is None:
            return _Manifest()
        manifest_data = json.loads(
            (self.location / commit / _MANIFEST_FILE).read_text()
        )
        # Manifests from earlier releases have no ``contested`` field, so treat every partition as dirty.
        return _Manifest(
            **{"contested": list(map(_parse_partition_value, manifest_data["settled"]))}
            | manifest_data
        )

    def _publish(
        self,
        commit: str,
        manifest: _Manifest,
        batch: BatchId | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        if self.version() != manifest.commit:
            raise ConcurrentWriteError(
                f"{self.location.path} changed while {commit} was being written"
            )
        batches = manifest.batches | ({batch.stream: batch.number} if batch else {})
        new_manifest = replace(
            manifest,
            commit=commit,
            batches=batches,
            notes={**manifest.notes, **(notes or {})},
        )
        (self.location / commit / _MANIFEST_FILE).publish_text(
            json.dumps(asdict(new_manifest), indent=1)
        )
        (self.location / _LATEST_COMMIT_FILE).write_text(
            f"{_parse_commit_number(commit)}\n"
        )
