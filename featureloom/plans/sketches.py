"""Approximate aggregations using fixed-size, mergeable sketches, for data too large to count exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.times import DAY
from featureloom.plans.features import resolve_anchor, filter_attributable, in_window
from featureloom.plans.history import deduplicate_snapshots
from featureloom.plans.monitoring import unpivot_numeric_features

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error below 1%. Small sets are stored as lists and use little memory.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _distinct_sketch(column: str, condition: Column | None = None) -> Column:
    # Hash the values first: the HLL sketch skips empty strings, which are valid IDs.
    should_count = (
        F.isnotnull(column) if condition is None else F.isnotnull(column) & condition
    )
    return F.hll_sketch_agg(F.when(should_count, F.xxhash64(column)), _HLL_LG_CONFIG_K)


def estimate_entity_coverage(events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative active entities from daily HLL sketches."""
    by_day = filter_attributable(events).groupBy(
        F.col("event_ts").cast("date").alias("event_date")
    )
    daily_sketches = by_day.agg(
        F.count("*").alias("events"), _distinct_sketch("entity_id").alias("sketch")
    )
    date_window = Window.orderBy(F.unix_date("event_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "event_date",
        "events",
        F.hll_sketch_estimate("sketch").alias("entities_1d"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("entities_7d"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias(
            "entities_to_date"
        ),
    )


def estimate_session_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct sessions per entity over the last day and week. Inactive entities get exactly 0."""
    anchor = resolve_anchor(events)
    attributable_events = filter_attributable(events)
    by_entity = attributable_events.filter(in_window(anchor, 7 * DAY)).groupBy(
        "entity_id"
    )
    recent_counts = by_entity.agg(
        F.count("*").alias("events_7d"),
        F.hll_sketch_estimate(
            _distinct_sketch("session_id", in_window(anchor, DAY))
        ).alias("sessions_24h"),
        F.hll_sketch_estimate(_distinct_sketch("session_id")).alias("sessions_7d"),
    )
    return (
        attributable_events.select("entity_id")
        .distinct()
        .join(recent_counts, "entity_id", "left")
        .fillna(0)
    )


def estimate_feature_quantiles(history: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of each numeric feature per run and version."""
    values = unpivot_numeric_features(deduplicate_snapshots(history)).filter(
        "value IS NOT NULL"
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return values.groupBy("as_of_ts", "feature_version", "feature").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("value").alias("max_value"),
    )
