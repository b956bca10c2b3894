"""Query helpers for creating isolated scratch stores and reading input tables as streams."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs.parallel import run_concurrently
from featureloom.jobs.workflows import import_tables
from featureloom.sources.datasets import load
from featureloom.sources.replay import write_in_order, replay_as_stream
from featureloom.sources.scratch import create_scratch_dir
from featureloom.sources.stores import Stores
from featureloom.sources.topics import FileTopic

log = logging.getLogger("featureloom")


def create_scratch_stores(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> Stores:
    """Create scratch stores containing only copies of the input tables named in ``seed_tables``."""
    stores = Stores(create_scratch_dir(spark, "stores"))
    import_tables(data_dir, stores, seed_tables)
    return stores


def create_message_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Create a topic that delivers the message backlog in multiple micro-batches, ordered by broker timestamp."""
    topic_dir = create_scratch_dir(spark, "topic")
    messages_df = load(spark, data_dir, "event_messages")
    return FileTopic(
        topic_dir, files_per_batch=write_in_order(messages_df, topic_dir, "broker_ts")
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic backlog as a stream of multiple micro-batches."""
    return replay_as_stream(load(spark, data_dir, "event_messages"), "broker_ts")


def prepare_stores_and_stream(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> tuple[Stores, DataFrame]:
    """Run :func:`create_scratch_stores` and :func:`read_message_stream` concurrently and return both results."""
    stores, messages_df = run_concurrently(
        spark,
        lambda: create_scratch_stores(spark, data_dir, *seed_tables),
        lambda: read_message_stream(spark, data_dir),
    )
    return stores, messages_df


def read_event_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Replay the given ``columns`` of the stored events as a stream of multiple micro-batches."""
    return replay_as_stream(
        load(spark, data_dir, "raw_events").select("ingested_at", *columns),
        "ingested_at",
    )


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lookup requests as a stream of multiple micro-batches."""
    return replay_as_stream(load(spark, data_dir, "lookup_requests"), "request_id")
