"""Streaming consumers that write the event topic to the stores.

No watermark is set: late events are always accepted and are included in subsequent snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from featureloom.jobs.ingest import IngestCounts, route_records
from featureloom.jobs.materialize import (
    build_incremental_snapshots,
    build_initial_snapshots,
    store_snapshots,
)
from featureloom.operators.rows import cached
from featureloom.plans import messages
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.scratch import temporary_dir
from featureloom.sources.stores import Stores
from featureloom.sources.table import BatchId
from featureloom.streaming.runner import BatchHandler, StreamRun


def for_each_decoded_batch(
    records: DataFrame, run: StreamRun, handler: BatchHandler
) -> None:
    """Decode and cache each micro-batch of topic ``records``, then pass it to ``handler``."""

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df) as decoded_df:
            handler(decoded_df, batch)

    run.for_each_batch(messages.decode(records), process_batch)


@dataclass
class EventBatchWriter:
    """Stores or quarantines decoded micro-batches, summing counts in ``total``. ``gate`` is passed to ``route_records``."""

    stores: Stores
    gate: Settings | None = None
    total: IngestCounts = field(default=IngestCounts(), init=False)

    def __call__(self, decoded_df: DataFrame, batch: BatchId) -> None:
        self.total += route_records(decoded_df, self.stores, self.gate, batch)


@dataclass
class FeatureMaterializer:
    """Ingests decoded micro-batches into the event store and materializes offline and online features.

    A full scan of the event store is needed only for the first batch of a run, or after another job has
    written to it. Other batches update the previous snapshots incrementally.
    """

    stores: Stores
    settings: Settings = DEFAULT_SETTINGS
    _snapshots: DataFrame | None = field(default=None, init=False)
    _events_version: str | None = field(default=None, init=False)

    def __call__(self, decoded_df: DataFrame, batch: BatchId) -> None:
        event_store = self.stores.events
        is_incremental = (
            self._snapshots is not None
            and event_store.version() == self._events_version
        )
        if (
            not route_records(decoded_df, self.stores, batch=batch).accepted
            and batch.number > 0
        ):
            return
        with temporary_dir(decoded_df.sparkSession, "refresh") as scratch_dir:
            if is_incremental:
                snapshots = build_incremental_snapshots(
                    self._snapshots,
                    messages.select_valid_events(decoded_df),
                    event_store,
                    scratch_dir,
                )
            else:
                snapshots = build_initial_snapshots(event_store, scratch_dir)
            self._snapshots = store_snapshots(
                snapshots, self.stores.history, self.stores.online, self.settings, batch
            )
        self._events_version = event_store.version()


def consume(
    records: DataFrame,
    stores: Stores,
    run: StreamRun,
    gate_settings: Settings | None = None,
) -> IngestCounts:
    """Validate a stream of ``records``, upsert its events and return the ingest counts for this run."""
    writer = EventBatchWriter(stores, gate_settings)
    for_each_decoded_batch(records, run, writer)
    return writer.total


def consume_and_materialize(
    records: DataFrame,
    stores: Stores,
    run: StreamRun,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Keep the offline and online stores up to date, with the same results as a batch run over the same events.

    All entities share one as-of time, so any new event shifts every window and each micro-batch
    rewrites every snapshot. See ``maintain_rolling_features`` for the incremental alternative.
    """
    for_each_decoded_batch(records, run, FeatureMaterializer(stores, settings))
