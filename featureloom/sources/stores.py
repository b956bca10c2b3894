"""Stores for events, offline feature history, online feature values and quarantined messages."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.times import MICROSECOND, from_micros, instant
from featureloom.operators.rows import union_by_name
from featureloom.sources.files import Location
from featureloom.sources.table import (
    BatchId,
    DatePartitioning,
    TableSpec,
    CommitMetadata,
    PartitionValues,
    Table,
)

EVENT_PARTITIONING = DatePartitioning("event_date", "event_ts")
EVENT_CLUSTER_COLUMNS = ("entity_id", "event_type")
SNAPSHOT_PARTITIONING = DatePartitioning("as_of_date", "as_of_ts")
SNAPSHOT_CLUSTER_COLUMNS = ("entity_id",)

# ``revision`` counts the corrections applied to a message, so that redelivering it cannot revert them.
PROVENANCE_SCHEMA = schemas.build_schema(schemas.ARRIVAL_SCHEMA, revision=schemas.COUNT)


def _add_missing_columns(
    df: DataFrame, optional_columns: Iterable[str], spec: TableSpec
) -> DataFrame:
    missing_columns = set(optional_columns) - set(df.columns)
    return df.withColumns(
        {name: F.lit(None).cast(spec.schema[name].dataType) for name in missing_columns}
    )


class EventStore(Table):
    """Flattened events, deduplicated by ID. The latest arrival replaces the whole row, regardless of event time.

    Arrival metadata is stored with each row, so upserts are idempotent and order-independent. A row
    without arrival metadata, such as an imported row, has lower precedence than any message.
    """

    def __init__(self, location: Location) -> None:
        schema = schemas.build_schema(schemas.INGESTED_EVENT_SCHEMA, PROVENANCE_SCHEMA)
        # Corrections can affect any date partition, so compaction is expensive and runs infrequently.
        spec = TableSpec(
            schema,
            ["event_id"],
            PROVENANCE_SCHEMA.names,
            EVENT_PARTITIONING,
            EVENT_CLUSTER_COLUMNS,
            max_appends=1024,
        )
        super().__init__(location, spec)

    def seed(self, events: DataFrame) -> None:
        """Overwrite the store with ``events``, which must have unique IDs."""
        self.overwrite(self._completed(events))

    def put(
        self,
        events: DataFrame,
        batch: BatchId | None = None,
        touched: PartitionValues | None = None,
    ) -> None:
        """Upsert flattened ``events``, including any arrival metadata columns they have."""
        self.upsert(self._completed(events), batch, touched)

    def revise(self, events: DataFrame) -> None:
        """Upsert corrected ``events``, originally read from :meth:`current`, with an incremented revision."""
        self.put(events.withColumn("revision", F.expr("coalesce(revision, 0) + 1")))

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the events in ``[start, end)``, scanning only the matching date partitions."""
        min_ts = instant(start)
        max_ts = instant(end - MICROSECOND)
        partition_filter = F.col(EVENT_PARTITIONING.column).between(
            min_ts.cast("date"), max_ts.cast("date")
        )
        time_filter = F.col("event_ts").between(min_ts, max_ts)
        return (
            self.current()
            .filter(partition_filter & time_filter)
            .select(*schemas.EVENT_SCHEMA.names)
        )

    def _completed(self, events: DataFrame) -> DataFrame:
        now = from_micros(F.unix_micros(F.current_timestamp()))
        padded_df = _add_missing_columns(
            events, ["ingested_at", *PROVENANCE_SCHEMA.names], self.layout
        )
        return padded_df.withColumn("ingested_at", F.coalesce("ingested_at", now))


class OfflineStore(Table):
    """Offline history of feature snapshots.

    Snapshots with the same key are deduplicated by keeping the one that includes the latest event,
    with ties broken by the latest write. All rows in a write share the same ``write_seq``.
    """

    def __init__(self, location: Location) -> None:
        spec = TableSpec(
            schemas.STORED_SNAPSHOT_SCHEMA,
            schemas.SNAPSHOT_KEY,
            schemas.SNAPSHOT_DEDUP_ORDER,
            SNAPSHOT_PARTITIONING,
            SNAPSHOT_CLUSTER_COLUMNS,
        )
        super().__init__(location, spec)

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: CommitMetadata | None = None,
        touched: PartitionValues | None = None,
    ) -> DataFrame:
        """Append rows that already have a ``write_seq``, such as imported history."""
        if notes is None:
            notes = {
                "write_seq": max(
                    self.last_write_seq(),
                    df.agg(F.max("write_seq")).collect()[0][0] or 0,
                )
            }
        return super().append(df, batch, notes, touched)

    def record(self, snapshots: DataFrame, batch: BatchId | None = None) -> DataFrame:
        """Append ``snapshots`` with the next ``write_seq`` and return the written rows."""
        sequenced_df, metadata = self._numbered(snapshots)
        return self.append(sequenced_df, batch, metadata).select(
            *schemas.SNAPSHOT_SCHEMA.names
        )

    def replace_dates(self, snapshots: DataFrame) -> DataFrame:
        """Overwrite the date partitions present in ``snapshots`` and return the written rows."""
        sequenced_df, metadata = self._numbered(snapshots)
        return self.overwrite_parts(
            sequenced_df, distinct_keys=True, notes=metadata
        ).select(*schemas.SNAPSHOT_SCHEMA.names)

    def correct(self, snapshots: DataFrame) -> None:
        """Replace all stored rows matching the keys in ``snapshots``, even those with higher precedence."""
        date_rows = (
            snapshots.select(F.col("as_of_ts").cast("date")).distinct().collect()
        )
        existing_df = self.stored().filter(
            F.col(SNAPSHOT_PARTITIONING.column).isin([date for (date,) in date_rows])
        )
        unchanged_df = existing_df.join(snapshots, list(schemas.SNAPSHOT_KEY), "anti")
        sequenced_df, metadata = self._numbered(snapshots)
        self.overwrite_parts(
            union_by_name(unchanged_df, sequenced_df),
            distinct_keys=False,
            notes=metadata,
        )

    def last_write(self) -> DataFrame:
        """Return the snapshots from the latest write."""
        latest_df = self.stored().filter(F.col("write_seq") == self.last_write_seq())
        return latest_df.select(*schemas.SNAPSHOT_SCHEMA.names)

    def last_write_seq(self) -> int:
        """Return the highest ``write_seq``, or 0. Scans the table only if the commit metadata lacks it."""
        write_seq = self.notes().get("write_seq")
        if write_seq is None and self.exists():
            write_seq = self.stored().agg(F.max("write_seq")).collect()[0][0]
        return write_seq or 0

    def _numbered(self, snapshots: DataFrame) -> tuple[DataFrame, CommitMetadata]:
        next_seq = self.last_write_seq() + 1
        return snapshots.withColumn("write_seq", F.lit(next_seq)), {
            "write_seq": next_seq
        }


class OnlineStore(Table):
    """Key-value store for online serving, with last-write-wins semantics and no TTL."""

    def __init__(self, location: Location) -> None:
        super().__init__(
            location,
            TableSpec(
                schemas.ONLINE_ENTRY_SCHEMA, ["store_key"], cluster=["store_key"]
            ),
        )


class QuarantineStore(Table):
    """Raw topic records rejected from the event store, deduplicated and stored with a rejection reason."""

    def __init__(self, location: Location) -> None:
        schema = schemas.build_schema(
            schemas.MESSAGE_SCHEMA, emit_seq=schemas.COUNT, reason=schemas.TEXT
        )
        super().__init__(location, TableSpec(schema, schemas.RECORD_KEY))

    def hold(self, records: DataFrame, batch: BatchId | None = None) -> None:
        """Quarantine ``records``, which must have a ``reason`` column."""
        self.upsert(_add_missing_columns(records, ["emit_seq"], self.layout), batch)


class Stores:
    """All stores for one deployment, located under ``root``.

    Attributes:
        events: The event store.
        history: The offline snapshots.
        backfills: Historical snapshots that were computed retroactively and never served.
        online: The feature values currently being served.
        invalid: Records that fail event schema validation.
        unsupported: Valid records quarantined because of an unsupported schema version.
        archive: The JSON Lines copy of the latest batch of application events.
        training_set: The latest CSV export.
    """

    def __init__(self, root: Location) -> None:
        self.root = root
        self.events = EventStore(root / "events")
        self.history = OfflineStore(root / "history")
        self.backfills = OfflineStore(root / "backfills")
        self.online = OnlineStore(root / "online")
        self.invalid = QuarantineStore(root / "invalid_messages")
        self.unsupported = QuarantineStore(root / "unsupported_messages")
        self.archive = root / "event_archive"
        self.training_set = root / "training_set"

    def checkpoint(self, job_name: str) -> Location:
        """Return the checkpoint location for the streaming job ``job_name``."""
        return self.root / "checkpoints" / job_name
