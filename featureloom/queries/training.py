"""Queries for labels, training sets and model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs import training as exports
from featureloom.models import purchases, segments
from featureloom.plans import point_in_time, training
from featureloom.queries.workspace import log
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.datasets import load
from featureloom.sources.scratch import create_scratch_dir


def _load_history_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "feature_snapshots"), load(
        spark, data_dir, "raw_events"
    )


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's labels from all of its stored events."""
    return training.compute_lifetime_labels(load(spark, data_dir, "raw_events"))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, positive label count, label rate and maximum timestamp of the latest training set."""
    return training.summarize_training_set(
        training.build_latest_training_set(*_load_history_and_events(spark, data_dir))
    )


def export_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshots with their labels as CSV and read the export back."""
    target = create_scratch_dir(spark, "training")
    log.info(
        "%s", exports.export_latest(*_load_history_and_events(spark, data_dir), target)
    )
    return exports.read_latest(target)


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored snapshot with purchases in the next 24 hours."""
    return training.compute_snapshot_labels(*_load_history_and_events(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its entity's latest snapshot as of the request time."""
    requests_df = load(spark, data_dir, "lookup_requests")
    return point_in_time.join_snapshots_as_of_request(
        requests_df, load(spark, data_dir, "feature_snapshots")
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a point-in-time training set for the requests, free of data leakage, and read it back."""
    target = create_scratch_dir(spark, "training")
    requests_df = load(spark, data_dir, "lookup_requests")
    log.info(
        "%s",
        exports.export_point_in_time(
            requests_df, *_load_history_and_events(spark, data_dir), target
        ),
    )
    return spark.read.parquet(target.path)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored features available to each request with recomputed features."""
    requests_df = load(spark, data_dir, "lookup_requests")
    return point_in_time.training_serving_skew(
        requests_df, *_load_history_and_events(spark, data_dir)
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-day purchase model and return its scores on the out-of-time holdout snapshots."""
    target = create_scratch_dir(spark, "propensity")
    evaluation = purchases.train_propensity(
        *_load_history_and_events(spark, data_dir), target
    )
    log.info("test quality: %s", evaluation.quality)
    return evaluation.predictions


def purchase_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-day spend model and return its predictions on the out-of-time holdout snapshots."""
    target = create_scratch_dir(spark, "spend")
    evaluation = purchases.train_spend(
        *_load_history_and_events(spark, data_dir), target
    )
    log.info("test quality: %s", evaluation.quality)
    return evaluation.predictions


def batch_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each requested entity on both its online and offline features using the same model."""
    scratch_dir = create_scratch_dir(spark, "scoring")
    history_df, events_df = _load_history_and_events(spark, data_dir)
    purchases.train_scorer(history_df, events_df, scratch_dir / "model")
    requests_df = load(spark, data_dir, "lookup_requests")
    online_df = load(spark, data_dir, "online_features")
    return purchases.score_both_stores(
        requests_df,
        online_df,
        history_df,
        scratch_dir / "model",
        scratch_dir / "scores",
        settings,
    )


def entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity to one of five behavioural segments based on its latest features."""
    history_df = load(spark, data_dir, "feature_snapshots")
    return segments.segment_entities(history_df, create_scratch_dir(spark, "segments"))
