"""Queries that run streaming jobs by replaying input tables in micro-batches until all input is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.times import instant
from featureloom.plans import serving
from featureloom.plans.features import INPUT_COLUMNS
from featureloom.queries.workspace import (
    read_event_stream,
    read_message_stream,
    read_request_stream,
    prepare_stores_and_stream,
)
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.files import Location
from featureloom.sources.replay import replay_as_stream
from featureloom.sources.scratch import create_scratch_dir
from featureloom.sources.stores import OnlineStore
from featureloom.sources.table import BatchId
from featureloom.streaming import aggregates, consumer, requests
from featureloom.streaming.feature_service import (
    INBOX_ORDER,
    FeatureService,
    build_inbox_rows,
)
from featureloom.streaming.gap_alerts import monitor_gaps
from featureloom.streaming.hot_entities import track_hot_entities
from featureloom.streaming.rolling_features import maintain_rolling_features
from featureloom.streaming.runner import StreamRun
from featureloom.streaming.topic_quality import monitor_topic


def _create_target_and_run(
    spark: SparkSession, *, keyed_state: bool = False
) -> tuple[Location, StreamRun]:
    scratch_dir = create_scratch_dir(spark, "stream")
    state_partitions = spark.sparkContext.defaultParallelism if keyed_state else None
    return scratch_dir / "output", StreamRun(
        scratch_dir / "checkpoint", state_partitions=state_partitions
    )


def stream_materialize(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Consume the topic, materialize features after each micro-batch and return the last snapshots written."""
    stores, messages_df = prepare_stores_and_stream(spark, data_dir, "raw_events")
    consumer.consume_and_materialize(
        messages_df, stores, StreamRun(stores.checkpoint("materialize")), settings
    )
    return stores.history.last_write()


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    stall_at: datetime = datetime.max,
) -> DataFrame:
    """Monitor the stores during streaming updates and return the gaps found, flagging those that raised an alert.

    To simulate an outage, the updater skips records with a broker timestamp at or after ``stall_at``.
    """
    stores, messages_df = prepare_stores_and_stream(
        spark, data_dir, "raw_events", "feature_snapshots", "online_features"
    )
    materializer = consumer.FeatureMaterializer(stores, settings)

    def update_stores(decoded_df: DataFrame, batch_id: BatchId) -> None:
        before_stall_df = decoded_df.filter(F.col("broker_ts") < instant(stall_at))
        if not before_stall_df.isEmpty():
            materializer(before_stall_df, batch_id)

    return monitor_gaps(
        messages_df, stores, *_create_target_and_run(spark), settings, update_stores
    )


def stream_feature_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process events and lookups as one time-ordered stream; return each request with its point-in-time rolling features."""
    inbox_df = build_inbox_rows(
        load(spark, data_dir, "raw_events"), load(spark, data_dir, "lookup_requests")
    )
    target, stream_run = _create_target_and_run(spark)
    return FeatureService(target).serve(
        replay_as_stream(inbox_df, *INBOX_ORDER), stream_run
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count redelivered, invalid, unsupported and late topic messages per hour."""
    return monitor_topic(
        read_message_stream(spark, data_dir), *_create_target_and_run(spark), settings
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's features over rolling windows ending at its latest event."""
    return maintain_rolling_features(
        read_event_stream(spark, data_dir, *INPUT_COLUMNS),
        *_create_target_and_run(spark),
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per entity, updating them as late events arrive."""
    events_df = read_event_stream(
        spark, data_dir, "entity_id", "event_type", "event_ts", "price"
    )
    return aggregates.maintain_daily_totals(
        events_df, *_create_target_and_run(spark, keyed_state=True)
    )


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per category over one-hour windows that slide every 15 minutes."""
    events_df = read_event_stream(
        spark, data_dir, "category", "event_type", "event_ts", "price"
    )
    return aggregates.maintain_category_windows(
        events_df, *_create_target_and_run(spark, keyed_state=True)
    )


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that account for roughly 0.5% or more of all events, with estimated counts."""
    return track_hot_entities(
        read_event_stream(spark, data_dir, "entity_id"), *_create_target_and_run(spark)
    )


def stream_online_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream offline writes into an empty online store and return its entries with raw and parsed values."""
    target, stream_run = _create_target_and_run(spark, keyed_state=True)
    online_store = OnlineStore(target)
    aggregates.publish_online(
        replay_as_stream(load(spark, data_dir, "feature_snapshots"), "write_seq"),
        online_store,
        stream_run,
        settings,
    )
    parsed_df = online_store.current().withColumn(
        "snapshot", serving.parse_trusted_snapshot()
    )
    return parsed_df.select("store_key", "store_value", "snapshot.*")


def stream_feature_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Serve the request stream and return the hourly number of requests served by each store."""
    online_df = load(spark, data_dir, "online_features")
    served_features_df = serving.resolve_served_features(
        load(spark, data_dir, "feature_snapshots"), online_df, settings
    )
    responses_df = requests.serve_requests(
        read_request_stream(spark, data_dir),
        served_features_df,
        *_create_target_and_run(spark),
    )
    return serving.summarize_hourly_sources(responses_df)


def stream_request_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request with purchases in the next 24 hours, using the request and event streams."""
    events_df = read_event_stream(
        spark, data_dir, "entity_id", "event_type", "event_ts", "price"
    )
    return requests.label_requests(
        read_request_stream(spark, data_dir), events_df, *_create_target_and_run(spark)
    )
