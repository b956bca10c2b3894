"""Queries that publish to, read from and reconcile the online store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.jobs import drill, lookups, materialize, reports
from featureloom.jobs.damage import FeatureStores
from featureloom.plans import reconciliation, serving
from featureloom.plans.features import entity_features
from featureloom.queries.workspace import create_scratch_stores
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.scratch import create_scratch_dir


def _load_offline_and_online(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "feature_snapshots"), load(
        spark, data_dir, "online_features"
    )


def _create_feature_stores(spark: SparkSession, data_dir: str) -> FeatureStores:
    load_table = partial(load, spark, data_dir)
    return FeatureStores(
        spark,
        partial(load_table, "feature_snapshots"),
        partial(load_table, "online_features"),
    )


def materialize_online(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize and publish features, then return all online entries with newly ``published`` values parsed."""
    stores = create_scratch_stores(spark, data_dir, "online_features")
    events_df = load(spark, data_dir, "raw_events")
    written_df = materialize.store_snapshots(
        entity_features(events_df), stores.history, stores.online, settings
    )
    published_keys_df = written_df.select(
        serving.store_key(settings), F.lit(True).alias("published")
    )
    entries_df = (
        stores.online.current()
        .join(published_keys_df, "store_key", "left")
        .fillna(False)
    )
    parsed_df = entries_df.withColumn(
        "snapshot", F.when(F.col("published"), serving.parse_trusted_snapshot())
    )
    return parsed_df.select(
        *entries_df.columns, *(f"snapshot.{name}" for name in schemas.SNAPSHOT_FIELDS)
    )


def online_read(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the decoded online value for each requested entity, distinguishing missing from corrupt values."""
    requests_df = load(spark, data_dir, "lookup_requests")
    return serving.read_online(
        requests_df, load(spark, data_dir, "online_features"), settings
    )


def feature_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Serve each request from the online store, falling back to the offline history."""
    requests_df = load(spark, data_dir, "lookup_requests").select(
        "request_id", "entity_id"
    )
    return lookups.write_lookup_results(
        requests_df,
        _create_feature_stores(spark, data_dir),
        create_scratch_dir(spark, "answers"),
        settings,
    )


def store_outage_drill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how lookups and reconciliation behave when either feature store is empty or corrupt."""
    requests_df = load(spark, data_dir, "lookup_requests")
    return drill.simulate_outages(
        requests_df,
        _create_feature_stores(spark, data_dir),
        create_scratch_dir(spark, "drill"),
        settings,
    )


def online_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sync the online store with the offline history and return each repaired key with the reason."""
    online_store = create_scratch_stores(spark, data_dir, "online_features").online
    return materialize.repair_online(
        load(spark, data_dir, "feature_snapshots"), online_store, settings
    )


def reconciliation_diffs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return entities whose online features differ from their latest snapshot, with the values from both stores."""
    return reconciliation.find_mismatches(
        *_load_offline_and_online(spark, data_dir), settings
    )


def reconciliation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the overall online/offline reconciliation status across all entities."""
    return reports.reconcile(
        FeatureStores.in_folder(spark, data_dir), settings
    ).selectExpr(
        "* EXCEPT (mismatches, reason, cause)",
        "array_join(mismatches.entity_id, '|') AS example_entities",
    )


def reconciliation_spot_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Spot-check online/offline consistency for the first 25 entities by ID."""
    return reconciliation.spot_check(
        *_load_offline_and_online(spark, data_dir), settings
    )


def store_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count entities grouped by which stores contain them."""
    events_df = load(spark, data_dir, "raw_events")
    return reconciliation.compute_store_coverage(
        events_df, *_load_offline_and_online(spark, data_dir), settings
    )
