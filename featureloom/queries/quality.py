"""Data quality checks and monitoring queries for the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from featureloom.jobs import reports
from featureloom.jobs.damage import FeatureStores
from featureloom.plans import app_events, monitoring, quality, sketches
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.scratch import create_scratch_dir


def _load_events_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "raw_events"), load(
        spark, data_dir, "feature_snapshots"
    )


def _with_joined_lists(report_df: DataFrame) -> DataFrame:
    array_columns = [
        field.name
        for field in report_df.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return report_df.withColumns(
        {name: F.array_join(name, ",") for name in array_columns}
    )


def _write_report(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    events_df = load(spark, data_dir, "raw_events")
    stores = FeatureStores.in_folder(spark, data_dir)
    return reports.write_quality_report(
        events_df, stores, create_scratch_dir(spark, "report"), settings
    )


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the combined quality report and return its key metrics as a single row."""
    return quality.select_key_metrics(_write_report(spark, data_dir, settings))


def quality_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the combined quality report and return one row per metric, for dashboards."""
    return quality.unpivot_report_metrics(_write_report(spark, data_dir, settings))


def store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the row counts of the event store, snapshot history and training set."""
    return reports.write_metrics(
        *_load_events_and_history(spark, data_dir), create_scratch_dir(spark, "metrics")
    )


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, entity coverage and time range of the event store."""
    return quality.summarize_events(load(spark, data_dir, "raw_events"))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the snapshot history and the coverage of its latest run."""
    return quality.summarize_history(load(spark, data_dir, "feature_snapshots"))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs the application emitted more than once, as retries or with conflicting payloads."""
    return app_events.find_duplicate_ids(load(spark, data_dir, "app_events"))


def duplicate_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stored events that are likely duplicates submitted under different IDs."""
    return quality.find_potential_duplicates(load(spark, data_dir, "raw_events"))


def validation_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the event store's overall validation status for duplicates, missing fields and unsupported versions."""
    return _with_joined_lists(
        quality.validation_summary(load(spark, data_dir, "raw_events"), settings)
    )


def schema_compatibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify stored schema versions as compatible or incompatible and recommend an action."""
    return _with_joined_lists(
        quality.schema_compatibility(load(spark, data_dir, "raw_events"), settings)
    )


def freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the lag between the latest snapshot and the latest event, with a freshness status."""
    return quality.check_freshness(*_load_events_and_history(spark, data_dir), settings)


def entity_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return how far each entity's latest snapshot lags its activity, with a freshness status."""
    return quality.entity_freshness(
        *_load_events_and_history(spark, data_dir), settings
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily null rate of each event column."""
    return monitoring.compute_null_rates(load(spark, data_dir, "raw_events"))


def schema_version_rollout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the daily adoption of each schema version."""
    return monitoring.compute_version_rollout(
        load(spark, data_dir, "raw_events"), settings
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion delay of each day's events."""
    return monitoring.compute_arrival_lateness(load(spark, data_dir, "raw_events"))


def ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly ingestion volume with the same hour on previous days."""
    return monitoring.compute_ingest_volume(load(spark, data_dir, "raw_events"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of each numeric feature between runs."""
    return monitoring.compute_feature_drift(load(spark, data_dir, "feature_snapshots"))


def approx_entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time active entity counts."""
    return sketches.estimate_entity_coverage(load(spark, data_dir, "raw_events"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each numeric feature for each stored run."""
    return sketches.estimate_feature_quantiles(
        load(spark, data_dir, "feature_snapshots")
    )
