"""Queries that write, read and audit the offline feature history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureloom import schemas
from featureloom.functions.times import DAY, HOUR
from featureloom.jobs import materialize
from featureloom.plans import audit, history
from featureloom.queries.workspace import log, create_scratch_stores
from featureloom.sources.datasets import load


def materialize_features(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Materialize features and return the full history. Repeated runs are idempotent."""
    stores = create_scratch_stores(spark, data_dir, "feature_snapshots")
    events = load(spark, data_dir, "raw_events")
    for _ in range(runs):
        log.info("built %d snapshots", materialize.materialize(events, stores.history))
    return stores.history.stored().select(*schemas.SNAPSHOT_SCHEMA.names)


def backfill_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily midnight snapshots for all known entities and return the written rows."""
    history_store = create_scratch_stores(spark, data_dir).history
    return materialize.backfill_history(
        load(spark, data_dir, "raw_events"), history_store, DAY, idle=True
    )


def backfill_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly snapshots for entities active in the prior 24 hours and return the written rows."""
    history_store = create_scratch_stores(spark, data_dir).history
    return materialize.backfill_history(
        load(spark, data_dir, "raw_events"), history_store, HOUR, idle=False
    )


def scheduled_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize once per arrival date and return the history with each snapshot's ``run_date``."""
    stores = create_scratch_stores(spark, data_dir)
    run_log = materialize.RunLog(stores.root / "runs")
    completed_runs = materialize.run_schedule(
        load(spark, data_dir, "raw_events"), stores.history, run_log
    )
    log.info("did %d daily runs", len(completed_runs))
    return run_log.label(stores.history.current())


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and return each snapshot with its number of copies before compaction."""
    return materialize.compact_history(
        create_scratch_stores(spark, data_dir, "feature_snapshots").history
    )


def repair_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and replace snapshots invalidated by late-arriving events, and return the new rows."""
    history_store = create_scratch_stores(spark, data_dir, "feature_snapshots").history
    return materialize.repair_late_snapshots(
        load(spark, data_dir, "raw_events"), history_store
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each entity."""
    return history.get_latest_snapshots(load(spark, data_dir, "feature_snapshots"))


def entity_snapshot(
    spark: SparkSession, data_dir: str, entity_id: str = "guest"
) -> DataFrame:
    """Return the latest snapshot for one entity, or an empty DataFrame if it has none."""
    return history.get_latest_entity_snapshot(
        load(spark, data_dir, "feature_snapshots"), entity_id
    )


def feature_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges over which each entity's feature values were unchanged."""
    return history.build_change_ranges(load(spark, data_dir, "feature_snapshots"))


def feature_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run of a candidate feature version with the current version."""
    return history.compare_feature_versions(load(spark, data_dir, "feature_snapshots"))


def backfill_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored run with features recomputed from the event store."""
    return audit.audit_runs(
        load(spark, data_dir, "feature_snapshots"), load(spark, data_dir, "raw_events")
    )
