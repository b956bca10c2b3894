"""Queries that compute features directly from events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from featureloom.plans import (
    app_events,
    attributes,
    features,
    journeys,
    point_in_time,
    sketches,
)
from featureloom.sources.datasets import load

# The generic ``events`` table has no category column, so ``event_type`` is used instead.
GENERIC_EVENT_MAPPING = features.EventMapping(
    columns={
        "entity_id": "user_id",
        "event_ts": "ts",
        "event_type": "event_type",
        "category": "event_type",
        "price": "value",
    },
    types={"view": "page_view", "click": "click", "purchase": "purchase"},
)


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's features over 1-hour and 24-hour windows ending at the latest event."""
    return features.entity_features(load(spark, data_dir, "raw_events"))


def features_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 9, 10, 16, 30)
) -> DataFrame:
    """Compute each entity's point-in-time features at ``as_of``."""
    return features.entity_features(load(spark, data_dir, "raw_events"), as_of)


def windowed_counts(
    spark: SparkSession,
    data_dir: str,
    window_hours: Sequence[int] = features.WINDOW_HOURS,
) -> DataFrame:
    """Compute counts and sums per entity over each window (default: the last hour, day and week)."""
    return features.windowed_counts(load(spark, data_dir, "raw_events"), window_hours)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's category shares and ranks over the last day."""
    return features.compute_category_mix(load(spark, data_dir, "raw_events"))


def entity_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since each entity's last event, click, add-to-cart and purchase."""
    return features.compute_entity_recency(load(spark, data_dir, "raw_events"))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-window features per product."""
    return features.compute_product_features(load(spark, data_dir, "raw_events"))


def features_at_each_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time entity features as of each event's timestamp."""
    return point_in_time.features_at_each_event(load(spark, data_dir, "raw_events"))


def attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's dominant device and region over the last day of application events."""
    events = app_events.deduplicate_by_emit_order(load(spark, data_dir, "app_events"))
    flat_events = events.selectExpr(
        "entity_id", "event_ts", "metadata.attributes AS attributes_json"
    )
    return attributes.compute_dominant_attributes(flat_events)


def mapped_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity features per user of the generic ``events`` table, renaming columns to match it."""
    return features.entity_features(
        GENERIC_EVENT_MAPPING.apply(load(spark, data_dir, "events"))
    ).selectExpr(
        "entity_id AS user_id",
        "as_of_ts",
        "clicks_1h",
        "purchase_value_24h",
        "click_to_impression_ratio_24h",
        "last_active_ts",
        "dominant_category AS dominant_type",
        "dominant_category_share AS dominant_type_share",
    )


def approx_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's distinct session count over the last day and week."""
    return sketches.estimate_session_counts(load(spark, data_dir, "raw_events"))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary features per entity and session."""
    return journeys.compute_session_features(load(spark, data_dir, "raw_events"))


def linked_entities(
    spark: SparkSession, data_dir: str, shared_ids: Sequence[str] = journeys.SHARED_IDS
) -> DataFrame:
    """Find connected components of entity IDs linked by shared sessions, excluding ``shared_ids``."""
    return journeys.link_entities(load(spark, data_dir, "raw_events"), shared_ids)


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visit on each page eventually leads to a purchase."""
    return journeys.compute_page_purchase_probability(
        load(spark, data_dir, "raw_events")
    )
