"""Queries that export data for a cloud topic and data warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs import warehouse as loads
from featureloom.plans import warehouse
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.scratch import create_scratch_dir


def message_envelopes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Wrap each application event in a message envelope with routing fields and a base64 payload."""
    events_df = load(spark, data_dir, "app_events")
    return warehouse.flatten_envelopes(warehouse.to_envelopes(events_df, settings))


def warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert application events to the schema of the warehouse event table."""
    return warehouse.to_event_rows(load(spark, data_dir, "app_events"))


def warehouse_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from application events using the schema of the warehouse snapshot table."""
    return warehouse.to_snapshot_rows(load(spark, data_dir, "app_events"))


def export_bundle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the export bundle for the application events and return its manifest."""
    events_df = load(spark, data_dir, "app_events")
    return loads.export_bundle(events_df, create_scratch_dir(spark, "bundle"), settings)


def warehouse_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored events into a warehouse table and summarize loaded and rejected rows per date."""
    scratch_dir = create_scratch_dir(spark, "warehouse")
    return loads.load_events(
        load(spark, data_dir, "raw_events"),
        scratch_dir / "events",
        scratch_dir / "rejects",
    )


def warehouse_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot history into a warehouse table and summarize each date partition."""
    history_df = load(spark, data_dir, "feature_snapshots")
    return loads.load_snapshots(history_df, create_scratch_dir(spark, "warehouse"))
