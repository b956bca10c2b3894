"""Queries that publish, decode and ingest events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.json_values import deserialize_json
from featureloom.jobs import ingest, publishing
from featureloom.operators.rows import cached
from featureloom.plans import app_events, messages, topic_profile
from featureloom.queries.workspace import (
    log,
    create_message_topic,
    create_scratch_stores,
    prepare_stores_and_stream,
)
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.scratch import create_scratch_dir, staged
from featureloom.sources.stores import Stores
from featureloom.sources.topics import FileTopic
from featureloom.streaming.consumer import EventBatchWriter, consume
from featureloom.streaming.ledger import (
    ConsumptionLedger,
    read_record_keys,
    consume_new_records,
)
from featureloom.streaming.runner import StreamRun


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "event_messages")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish application events and return the topic's messages with selected fields parsed."""
    scratch_dir = create_scratch_dir(spark, "publish")
    topic = FileTopic(scratch_dir / "topic")
    events = load(spark, data_dir, "app_events")
    log.info(
        "published %d events",
        publishing.publish(events, topic, scratch_dir / "archive"),
    )
    parsed = topic.records().withColumn(
        "event", deserialize_json(F.col("message_value"), app_events.DOCUMENT_SCHEMA)
    )
    return parsed.select(
        "emit_seq",
        "message_key",
        "message_value",
        *(f"event.{name}" for name in ("event_id", "event_type", "event_ts")),
        *(f"event.metadata.{name}" for name in ("page", "category", "price")),
    )


def event_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive application events as JSON Lines and read them back as flattened rows."""
    archive_dir = create_scratch_dir(spark, "archive")
    publishing.write_archive(load(spark, data_dir, "app_events"), archive_dir)
    return publishing.read_archive(archive_dir)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid topic records into flattened events, dropping redeliveries."""
    events = messages.select_valid_events(
        messages.decode(_load_records(spark, data_dir))
    )
    return messages.drop_redeliveries(
        events.select(*schemas.RECORD_KEY, *schemas.EVENT_SCHEMA.names)
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return each with its first validation error."""
    quarantine = create_scratch_stores(spark, data_dir).invalid
    quarantine.hold(messages.invalid(messages.decode(_load_records(spark, data_dir))))
    return quarantine.current().select(
        *schemas.RECORD_KEY, "message_key", "message_value", "reason"
    )


def consume_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic into the event store and return all stored events with their ``origin``."""
    stores, records = prepare_stores_and_stream(spark, data_dir, "raw_events")
    log.info("%s", consume(records, stores, StreamRun(stores.checkpoint("consume"))))
    origin_expr = "if(broker_ts IS NULL, 'store', 'topic') AS origin"
    return stores.events.current().selectExpr(*schemas.EVENT_SCHEMA.names, origin_expr)


def _consume_with_limits(
    topic: FileTopic, stores: Stores, *limits: int | None, keys: DataFrame | None = None
) -> ConsumptionLedger:
    run = StreamRun(stores.checkpoint("consume"))
    for run_number, limit in enumerate(limits, start=1):
        log.info(
            "run %d consumed %d records",
            run_number,
            consume_new_records(topic, run, EventBatchWriter(stores), limit, keys),
        )
    return ConsumptionLedger(run.checkpoint)


def consume_in_runs(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Consume ``limit`` records, then half the total, then the rest; return each record's run and outcome."""
    stores = create_scratch_stores(spark, data_dir)
    topic = create_message_topic(spark, data_dir)
    with cached(read_record_keys(topic)) as keys:
        half_count = keys.count() // 2
        ledger = _consume_with_limits(topic, stores, limit, half_count, None, keys=keys)
    return ledger.outcomes(stores.events.current())


def consume_resume(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Stop the consumer early, resume it, and return the stored events with their source record keys."""
    stores = create_scratch_stores(spark, data_dir)
    _consume_with_limits(create_message_topic(spark, data_dir), stores, limit, None)
    columns = ["event_id", "entity_id", "event_type", "event_ts", "category", "price"]
    return stores.events.current().select(*columns, *schemas.RECORD_KEY)


def strict_ingest(
    spark: SparkSession, data_dir: str, fail_on_halt: bool = False
) -> DataFrame:
    """Ingest each partition up to its first invalid record and return the progress per partition."""
    event_store = create_scratch_stores(spark, data_dir).events
    return ingest.ingest_strictly(
        _load_records(spark, data_dir), event_store, fail_on_halt=fail_on_halt
    )


def version_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest only supported schema versions and return each record's outcome."""
    with cached(messages.decode(_load_records(spark, data_dir))) as decoded:
        log.info(
            "%s",
            ingest.route_records(
                decoded, create_scratch_stores(spark, data_dir), gate=settings
            ),
        )
        return staged(messages.classify_records(decoded, settings))


def merge_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the event store in one batch and return the changes per event ID."""
    return ingest.merge_backlog(
        _load_records(spark, data_dir),
        create_scratch_stores(spark, data_dir, "raw_events"),
    )


def upgrade_event_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest supported schema versions, then upgrade and replay unsupported events and return their outcomes."""
    stores = create_scratch_stores(spark, data_dir, "raw_events")
    ingest.ingest(_load_records(spark, data_dir), stores, gate=settings)
    outcomes = ingest.upgrade_versions(stores, settings)
    return outcomes.select(
        *schemas.EVENT_SCHEMA.names, "origin", "from_version", "rule", "outcome"
    )


def repair_stored_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event store with attributes as valid JSON and report what each row originally contained."""
    stores = create_scratch_stores(spark, data_dir)
    events = load(spark, data_dir, "raw_events")
    return ingest.repair_attributes(
        events, stores.events, stores.root / "unreadable_attributes"
    )


def scan_event_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 9, 10),
    end: datetime = datetime(2025, 9, 14),
) -> DataFrame:
    """Read events in ``[start, end)`` from the date-partitioned store."""
    return create_scratch_stores(spark, data_dir, "raw_events").events.between(
        start, end
    )


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backlog, redeliveries and key skew per topic partition."""
    return topic_profile.build_partition_report(load(spark, data_dir, "event_messages"))


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send for each schema version."""
    field_counts = topic_profile.count_fields(load(spark, data_dir, "event_messages"))
    return topic_profile.compute_field_shares(staged(field_counts))
