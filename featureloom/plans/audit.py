"""Audit stored snapshots against the current contents of the event store.

Events and snapshots are sorted into one timeline per entity, so the cost does not depend on the run
frequency or on how much the runs' windows overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import zero_if_null
from featureloom.functions.times import to_micros
from featureloom.operators.skew import salted_lookup_join
from featureloom.operators.timeline import (
    TIME_COL,
    add_cumulative_aggregates,
    as_of_join,
    compute_timeline_slices,
    spans_to_deltas,
)
from featureloom.plans.features import INPUT_COLUMNS, to_snapshots, filter_attributable
from featureloom.plans.history import (
    filter_current_version,
    difference_counts,
    differing_features,
)
from featureloom.plans.point_in_time import (
    DAY_MICROS,
    ENTITY_KEYS,
    compute_features_as_of,
    with_timeline_time,
)
from featureloom.schemas import FEATURE_COLUMNS
from featureloom.sources.scratch import staged


def _select_stored_features(history: DataFrame) -> DataFrame:
    stored_struct = F.struct(*FEATURE_COLUMNS, "last_active_ts").alias("stored")
    return filter_current_version(history).select(
        "entity_id", "as_of_ts", stored_struct
    )


def find_snapshots_with_late_events(history: DataFrame, events: DataFrame) -> DataFrame:
    """Return snapshots whose window contains events ingested after the anchor, counted in ``late_events``."""
    stored = _select_stored_features(history)
    delayed_events = filter_attributable(events).filter("ingested_at > event_ts")
    # An event is late for all anchors from its event time until it is ingested or leaves the window.
    late_until = F.least(
        F.col(TIME_COL) + DAY_MICROS, to_micros(F.col("ingested_at")) - 1
    )
    deltas = spans_to_deltas(
        with_timeline_time(delayed_events, "event_ts"),
        ENTITY_KEYS,
        F.col(TIME_COL),
        late_until,
        {"late_events": F.lit(1)},
    )
    slices = compute_timeline_slices(
        ENTITY_KEYS, with_timeline_time(history, "as_of_ts"), deltas
    )
    with_counts = add_cumulative_aggregates(
        with_timeline_time(stored, "as_of_ts"),
        deltas,
        ENTITY_KEYS,
        {"late_events": F.sum},
        slices,
    )
    return with_counts.filter("late_events > 0").drop(TIME_COL)


def recompute_snapshots(stale_snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute the snapshots from :func:`find_snapshots_with_late_events` and flag those that ``changed``."""
    entity_events = staged(
        salted_lookup_join(
            events.select(*INPUT_COLUMNS),
            stale_snapshots.select(ENTITY_KEYS).distinct(),
            ENTITY_KEYS,
            "semi",
        )
    )
    event_times = entity_events.selectExpr("entity_id", "event_ts AS last_active_ts")
    recomputed = compute_features_as_of(
        staged(
            as_of_join(
                stale_snapshots,
                event_times,
                ENTITY_KEYS,
                "as_of_ts",
                ["last_active_ts"],
            )
        ),
        entity_events,
        "as_of_ts",
    )
    stored = F.col("stored")
    features_differ = (
        F.array_size(differing_features(stored, F.struct(*FEATURE_COLUMNS))) > 0
    )
    changed = features_differ | (stored["last_active_ts"] != F.col("last_active_ts"))
    return to_snapshots(
        recomputed.withColumn("changed", changed), "late_events", "changed"
    )


def _count_expected_entities(history: DataFrame, first_seen: DataFrame) -> DataFrame:
    """For each anchor in the history, count the entities with an event at or before it."""
    deltas = with_timeline_time(first_seen, "debut").withColumn("expected", F.lit(1))
    anchors = with_timeline_time(history.select("as_of_ts").distinct(), "as_of_ts")
    with_counts = add_cumulative_aggregates(anchors, deltas, [], {"expected": F.sum})
    return with_counts.select("as_of_ts", zero_if_null("expected").alias("expected"))


def audit_runs(history: DataFrame, events: DataFrame) -> DataFrame:
    """For each stored run, count the missing entities, extra entities and entities with mismatched features."""
    first_seen = staged(
        filter_attributable(events)
        .groupBy("entity_id")
        .agg(F.min("event_ts").alias("debut"))
    )
    recomputed = compute_features_as_of(
        staged(_select_stored_features(history)), events, "as_of_ts"
    )
    expected_features = F.when(
        F.col("debut") <= F.col("as_of_ts"), F.struct(*FEATURE_COLUMNS)
    )
    run_stats = (
        recomputed.join(first_seen, ENTITY_KEYS, "left")
        .withColumn("names", differing_features(F.col("stored"), expected_features))
        .groupBy("as_of_ts")
        .agg(
            F.count("*").alias("stored"),
            F.count("names").alias("matched"),
            F.struct(*difference_counts(F.col("names"))).alias("differences"),
        )
    )
    return run_stats.join(
        _count_expected_entities(history, first_seen), "as_of_ts"
    ).selectExpr(
        "as_of_ts",
        "stored",
        "expected",
        "expected - matched AS missing",
        "stored - matched AS extra",
        "differences.*",
    )
