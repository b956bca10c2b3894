"""Job entry points that run against a deployment's stores. ``cli`` exposes each as a subcommand.

Parameter names determine the CLI options, and each command's return value is printed.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from featureloom import schemas
from featureloom.functions.times import HOUR
from featureloom.jobs import (
    drill,
    ingest,
    lookups,
    publishing,
    reports,
    training,
    warehouse,
    workflows,
)
from featureloom.jobs import materialize as snapshots
from featureloom.jobs.damage import FeatureStores
from featureloom.models import purchases
from featureloom.plans import serving
from featureloom.settings import Settings
from featureloom.sources.datasets import load
from featureloom.sources.exports import read_parquet
from featureloom.sources.files import Location
from featureloom.sources.replay import append_in_order, read_file_stream
from featureloom.sources.stores import Stores
from featureloom.sources.topics import Topic
from featureloom.streaming import (
    aggregates,
    consumer,
    feature_service,
    gap_alerts,
    rolling_features,
    topic_quality,
)
from featureloom.streaming import requests as request_streams
from featureloom.streaming.ledger import consume_new_records
from featureloom.streaming.runner import StreamRun


def import_tables(data: Location, stores: Stores) -> None:
    """Populate new stores from the event, snapshot and online tables in a data directory."""
    workflows.import_tables(data.path, stores)


def bootstrap(events: Location, stores: Stores) -> workflows.BootstrapResult:
    """Bootstrap the stores from application events, skipping completed stages."""
    return workflows.bootstrap(read_parquet(events, schemas.APP_EVENT_SCHEMA), stores)


def chain(
    events: Location, topic: Topic, stores: Stores, settings: Settings
) -> workflows.PipelineCounts:
    """Publish application events, consume them and materialize features in a single run."""
    return workflows.run_pipeline(
        read_parquet(events, schemas.APP_EVENT_SCHEMA), topic, stores, settings
    )


def rebuild(topic: Topic, stores: Stores, settings: Settings) -> training.Export:
    """Build new stores and a training set by replaying the entire topic."""
    return workflows.rebuild(topic.records(), stores, settings)


def publish(events: Location, topic: Topic, output: Location) -> dict:
    """Publish application events to the topic and write a JSON Lines copy to the output directory."""
    return {
        "published": publishing.publish(
            read_parquet(events, schemas.APP_EVENT_SCHEMA), topic, output
        )
    }


def consume(
    topic: Topic,
    stores: Stores,
    settings: Settings,
    gate: bool,
    every: str | None,
    limit: int | None,
    checkpoint: Location | None,
) -> ingest.IngestCounts:
    """Upsert the topic's new messages into the event store."""
    batch_writer = consumer.EventBatchWriter(stores, settings if gate else None)
    consume_new_records(
        topic,
        StreamRun(checkpoint or stores.checkpoint("consume"), every),
        batch_writer,
        limit,
    )
    return batch_writer.total


def consume_strictly(topic: Topic, stores: Stores, fail_on_halt: bool) -> DataFrame:
    """Ingest each partition of the topic up to its first invalid message."""
    return ingest.ingest_strictly(
        topic.records(), stores.events, fail_on_halt=fail_on_halt
    )


def consume_and_materialize(
    topic: Topic,
    stores: Stores,
    settings: Settings,
    every: str | None,
    limit: int | None,
    checkpoint: Location | None,
) -> dict:
    """Consume the topic and refresh both feature stores after every micro-batch."""
    run = StreamRun(checkpoint or stores.checkpoint("materialize"), every)
    return {
        "consumed": consume_new_records(
            topic, run, consumer.FeatureMaterializer(stores, settings), limit
        )
    }


def upgrade_versions(stores: Stores, settings: Settings) -> DataFrame:
    """Migrate stored and quarantined events that have unsupported schema versions."""
    return (
        ingest.upgrade_versions(stores, settings)
        .groupBy("from_version", "outcome")
        .count()
    )


def repair_attributes(stores: Stores, output: Location) -> DataFrame:
    """Rewrite stored attributes as JSON and list unparseable ones in the output directory."""
    return (
        ingest.repair_attributes(stores.events.current(), stores.events, output)
        .groupBy("form")
        .count()
    )


def materialize(stores: Stores, settings: Settings, offline_only: bool) -> dict:
    """Compute the current features, add them to the offline history and publish them to the online store."""
    online_store = None if offline_only else stores.online
    return {
        "snapshots": snapshots.materialize(
            stores.events.current(), stores.history, online_store, settings
        )
    }


def materialize_daily(stores: Stores) -> dict:
    """Materialize features for each completed ingestion day that has not been processed yet."""
    run_log = snapshots.RunLog(stores.root / "runs")
    today = datetime.now(UTC).date()
    runs = snapshots.run_schedule(
        stores.events.current(), stores.history, run_log, before=today
    )
    return {"run_dates": [run.run_date for run in runs]}


def backfill(stores: Stores, step_hours: float, active_only: bool) -> dict:
    """Backfill snapshots at regular intervals into a table separate from the served history."""
    events_df = stores.events.current()
    snapshots_df = snapshots.backfill_history(
        events_df, stores.backfills, step_hours * HOUR, idle=not active_only
    )
    return {"snapshots": snapshots_df.count(), "path": stores.backfills.location.path}


def repair_history(stores: Stores) -> DataFrame:
    """Recompute snapshots affected by late-arriving events."""
    return (
        snapshots.repair_late_snapshots(stores.events.current(), stores.history)
        .groupBy("changed")
        .count()
    )


def repair_online(stores: Stores, settings: Settings) -> DataFrame:
    """Rewrite online values that are inconsistent with the offline history."""
    return (
        snapshots.repair_online(stores.history.stored(), stores.online, settings)
        .groupBy("reason")
        .count()
    )


def compact(stores: Stores) -> dict:
    """Compact every store and list the superseded directories."""
    tables = [
        stores.events,
        stores.history,
        stores.backfills,
        stores.online,
        stores.invalid,
        stores.unsupported,
    ]
    for table in tables:
        table.compact()
    return {"superseded": [path for table in tables for path in table.superseded()]}


def get_features(entity: str, stores: Stores, settings: Settings) -> DataFrame:
    """Show the features served for an entity and the store they come from."""
    return lookups.lookup_entity(entity, FeatureStores.of(stores), settings)


def lookup(
    requests: Location, stores: Stores, output: Location, settings: Settings
) -> DataFrame:
    """Serve a table of lookup requests from the online store, falling back to the offline history."""
    requests_df = read_parquet(requests, schemas.LOOKUP_REQUEST_SCHEMA)
    return (
        lookups.write_lookup_results(
            requests_df, FeatureStores.of(stores), output, settings
        )
        .groupBy("source")
        .count()
    )


def outage_drill(
    requests: Location, stores: Stores, output: Location, settings: Settings
) -> DataFrame:
    """Run lookups and the consistency check while simulating each feature store being empty or corrupt."""
    requests_df = read_parquet(requests, schemas.LOOKUP_REQUEST_SCHEMA)
    return drill.simulate_outages(
        requests_df, FeatureStores.of(stores), output, settings
    )


def export_training_set(stores: Stores, output: Location) -> training.Export:
    """Export each entity's latest snapshot with its lifetime labels as CSV."""
    return training.export_latest(
        stores.history.stored(), stores.events.current(), output
    )


def export_point_in_time(
    requests: Location, stores: Stores, output: Location, backfilled: bool
) -> training.Export:
    """Export a point-in-time correct training set for a table of requests as Parquet."""
    requests_df = read_parquet(requests, schemas.LOOKUP_REQUEST_SCHEMA)
    history = stores.backfills if backfilled else stores.history
    return training.export_point_in_time(
        requests_df, history.stored(), stores.events.current(), output
    )


def train(stores: Stores, output: Location) -> dict:
    """Train, evaluate and save the next-day purchase propensity and spend models."""
    history_df = stores.history.stored()
    events_df = stores.events.current()
    return {
        "propensity": purchases.train_propensity(
            history_df, events_df, output / "propensity"
        ).quality,
        "spend": purchases.train_spend(history_df, events_df, output / "spend").quality,
    }


def export_bundle(events: Location, output: Location, settings: Settings) -> DataFrame:
    """Write the warehouse export bundle for application events."""
    return warehouse.export_bundle(
        read_parquet(events, schemas.APP_EVENT_SCHEMA), output, settings
    )


def load_warehouse_events(
    stores: Stores, output: Location, settings: Settings
) -> DataFrame:
    """Load the event store into its partitioned warehouse table."""
    table_name = settings.warehouse_event_table
    return warehouse.load_events(
        stores.events.current(), output / table_name, output / f"{table_name}_rejects"
    )


def load_warehouse_snapshots(
    stores: Stores, output: Location, settings: Settings
) -> DataFrame:
    """Load the offline history into its partitioned warehouse table."""
    return warehouse.load_snapshots(
        stores.history.stored(), output / settings.warehouse_snapshot_table
    )


def report(stores: Stores, output: Location, settings: Settings) -> DataFrame:
    """Write the combined data quality report and the row count metrics."""
    events_df = stores.events.current()
    feature_stores = FeatureStores.of(stores)
    feature_stores.run(
        lambda history, _: reports.write_metrics(
            events_df, history.rows, output / "metrics"
        )
    )
    return reports.write_quality_report(
        events_df, feature_stores, output / "quality", settings
    )


def _build_stream_run(
    output: Location, checkpoint: Location | None, every: str | None
) -> StreamRun:
    return StreamRun(checkpoint or output / "checkpoint", every)


def monitor_topic(
    topic: Topic,
    output: Location,
    settings: Settings,
    checkpoint: Location | None,
    every: str | None,
) -> DataFrame:
    """Maintain hourly counts of redelivered, invalid, unsupported and late messages."""
    run = _build_stream_run(output, checkpoint, every)
    return (
        topic_quality.monitor_topic(topic.stream(), output, run, settings)
        .groupBy("status")
        .count()
    )


def watch_gaps(
    topic: Topic,
    stores: Stores,
    output: Location,
    settings: Settings,
    checkpoint: Location | None,
    every: str | None,
) -> DataFrame:
    """Alert on gaps between the topic and the stores that persist beyond the configured thresholds."""
    run = _build_stream_run(output, checkpoint, every)
    gaps_df = gap_alerts.monitor_gaps(topic.stream(), stores, output, run, settings)
    return gaps_df.filter("alert").groupBy("gap", "severity").count()


def roll_features(
    feed: Location, output: Location, checkpoint: Location | None, every: str | None
) -> dict:
    """Maintain rolling features per entity from a file stream of flattened events."""
    events_df = read_file_stream(feed, schemas.INGESTED_EVENT_SCHEMA)
    run = _build_stream_run(output, checkpoint, every)
    return {
        "entities": rolling_features.maintain_rolling_features(
            events_df, output, run
        ).count()
    }


def total_days(
    feed: Location, output: Location, checkpoint: Location | None, every: str | None
) -> dict:
    """Maintain daily totals per entity from a file stream of flattened events, including arbitrarily late ones."""
    events_df = read_file_stream(feed, schemas.INGESTED_EVENT_SCHEMA)
    run = _build_stream_run(output, checkpoint, every)
    return {
        "entity_days": aggregates.maintain_daily_totals(
            events_df, output / "totals", run
        ).count()
    }


def roll_categories(
    feed: Location, output: Location, checkpoint: Location | None, every: str | None
) -> dict:
    """Maintain one-hour window aggregates per category from a file stream of flattened events."""
    events_df = read_file_stream(feed, schemas.INGESTED_EVENT_SCHEMA)
    run = _build_stream_run(output, checkpoint, every)
    return {
        "windows": aggregates.maintain_category_windows(
            events_df, output / "windows", run
        ).count()
    }


def publish_online(
    feed: Location,
    stores: Stores,
    settings: Settings,
    checkpoint: Location | None,
    every: str | None,
) -> dict:
    """Update the online store from a file stream of offline writes."""
    run = StreamRun(checkpoint or stores.checkpoint("publish_online"), every)
    aggregates.publish_online(
        read_file_stream(feed, schemas.STORED_SNAPSHOT_SCHEMA),
        stores.online,
        run,
        settings,
    )
    return {"keys": stores.online.current().count()}


def answer_requests(
    feed: Location,
    stores: Stores,
    output: Location,
    settings: Settings,
    checkpoint: Location | None,
    every: str | None,
) -> DataFrame:
    """Serve a file stream of lookup requests from the stores as of the start of the run."""
    features_df = serving.resolve_served_features(
        stores.history.stored(), stores.online.current(), settings
    )
    requests_df = read_file_stream(feed, schemas.LOOKUP_REQUEST_SCHEMA)
    run = _build_stream_run(output, checkpoint, every)
    return (
        request_streams.serve_requests(requests_df, features_df, output, run)
        .groupBy("source")
        .count()
    )


def label_requests(
    requests: Location,
    feed: Location,
    output: Location,
    checkpoint: Location | None,
    every: str | None,
) -> dict:
    """Incrementally label a growing table of requests with purchases from a file stream of flattened events."""
    streams = read_file_stream(
        requests, schemas.LOOKUP_REQUEST_SCHEMA
    ), read_file_stream(feed, schemas.INGESTED_EVENT_SCHEMA)
    labels_df = request_streams.label_requests(
        *streams, output, _build_stream_run(output, checkpoint, every)
    )
    return {"requests": labels_df.count()}


def enqueue(data: Location, feed: Location) -> None:
    """Append a data directory's events and lookup requests to the feature service's input, in arrival order."""
    events_df, requests_df = (
        load(data.spark, data.path, name) for name in ("raw_events", "lookup_requests")
    )
    append_in_order(
        feature_service.build_inbox_rows(events_df, requests_df),
        feed,
        *feature_service.INBOX_ORDER,
    )


def serve(
    feed: Location, output: Location, checkpoint: Location | None, every: str | None
) -> DataFrame:
    """Maintain rolling features offline and online, and serve each lookup request in the stream once."""
    inbox_df = read_file_stream(feed, feature_service.INBOX_SCHEMA)
    run = _build_stream_run(output, checkpoint, every)
    return (
        feature_service.FeatureService(output)
        .serve(inbox_df, run)
        .groupBy("source")
        .count()
    )
