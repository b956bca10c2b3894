"""Multi-job workflows: migration, the end-to-end pipeline, disaster recovery and bootstrapping."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from featureloom.jobs import publishing
from featureloom.jobs.ingest import ingest
from featureloom.jobs.materialize import materialize
from featureloom.jobs.parallel import run_concurrently
from featureloom.jobs.training import Export, export_latest
from featureloom.plans import app_events
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.stores import Stores
from featureloom.sources.topics import Topic
from featureloom.streaming.consumer import EventBatchWriter
from featureloom.streaming.ledger import consume_new_records
from featureloom.streaming.runner import StreamRun


def _require_empty_stores(stores: Stores) -> None:
    if any(table.exists() for table in (stores.events, stores.history, stores.online)):
        raise ValueError(f"{stores.root.path} is in use; choose a new location")


def import_tables(
    data_dir: str,
    stores: Stores,
    tables: Iterable[str] = ("raw_events", "feature_snapshots", "online_features"),
) -> None:
    """Copy the input ``tables`` from ``data_dir`` into new ``stores``, leaving the history uncompacted."""
    _require_empty_stores(stores)
    spark = stores.root.spark
    writers = {
        "raw_events": stores.events.seed,
        "feature_snapshots": stores.history.append,
        "online_features": stores.online.overwrite,
    }
    run_concurrently(
        spark,
        *(partial(writers[table], load(spark, data_dir, table)) for table in tables),
    )


@dataclass(frozen=True)
class PipelineCounts:
    """Counts of messages published, messages consumed and snapshots materialized by :func:`run_pipeline`."""

    published: int
    consumed: int
    materialized: int


def run_pipeline(
    events: DataFrame,
    topic: Topic,
    stores: Stores,
    settings: Settings = DEFAULT_SETTINGS,
) -> PipelineCounts:
    """Publish application ``events``, drain the topic into the stores, and refresh the features."""
    published = publishing.publish(events, topic, stores.archive)
    consumed = consume_new_records(
        topic, StreamRun(stores.checkpoint("consume")), EventBatchWriter(stores)
    )
    stores.events.compact()
    materialized = materialize(
        stores.events.current(), stores.history, stores.online, settings
    )
    return PipelineCounts(published, consumed, materialized)


def rebuild(
    records: DataFrame, stores: Stores, settings: Settings = DEFAULT_SETTINGS
) -> Export:
    """Populate new ``stores`` from all ``records`` of a topic and export the training set.

    The records are read as one batch, so committed consumer offsets are ignored. The corrupt
    stores are left untouched; cut over once the new ones have been verified.
    """
    _require_empty_stores(stores)
    ingest(records, stores)
    stores.events.compact()
    events = stores.events.current()
    materialize(events, stores.history, stores.online, settings)
    return export_latest(stores.history.stored(), events, stores.training_set)


@dataclass(frozen=True)
class BootstrapResult:
    """Per-stage counts from one :func:`bootstrap` run (0 for a skipped stage) and the resulting totals."""

    seeded_events: int
    materialized_features: int
    raw_event_count: int
    feature_snapshot_count: int
    training_dataset_rows: int


def _seed_event_store(events: DataFrame, stores: Stores) -> int:
    publishing.write_archive(events, stores.archive)
    stores.events.seed(app_events.flatten(app_events.deduplicate_by_emit_order(events)))
    return events.count()


def bootstrap(events: DataFrame, stores: Stores) -> BootstrapResult:
    """Initialize ``stores`` from a batch of application ``events``. Safe to run on every startup.

    A stage runs only if its store is empty. The training set is always exported, and nothing is
    published to the online store.
    """
    seeded = _seed_event_store(events, stores) if stores.events.is_empty() else 0
    stored_events = stores.events.current()
    event_count = stored_events.count()
    materialized = (
        materialize(stored_events, stores.history)
        if event_count and stores.history.is_empty()
        else 0
    )
    history = stores.history.stored()
    export = export_latest(history, stored_events, stores.training_set)
    return BootstrapResult(
        seeded, materialized, event_count, history.count(), export.rows
    )
