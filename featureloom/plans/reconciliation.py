"""Reconcile the online store against the offline feature history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import evaluate_once
from featureloom.functions.numbers import zero_if_null
from featureloom.functions.times import instant
from featureloom.operators.rows import newest, union_by_name
from featureloom.plans.history import round_for_comparison, differing_features
from featureloom.plans.serving import (
    get_latest_offline,
    decode_online_snapshots,
    filter_entries_by_prefix,
    store_key,
)
from featureloom.schemas import FEATURE_COLUMNS
from featureloom.settings import DEFAULT_SETTINGS, Settings

OUTCOMES = ("missing", "corrupt", "mismatch", "match")
SPOT_CHECK_ENTITIES = 25
MAX_MISMATCH_EXAMPLES = 5


def compare_stores(
    offline: DataFrame, online: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join ``get_latest_offline`` rows to their online values and classify each pair.

    ``outcome`` is one of :data:`OUTCOMES`; ``differing`` lists the mismatched features.
    Timestamps and version are not compared, since only the feature values matter for serving.
    """
    outcome = (
        F.when(F.isnull("has_entry"), "missing")
        .when(F.isnull("online"), "corrupt")
        .when(F.array_size("differing") > 0, "mismatch")
        .otherwise("match")
    )
    return (
        offline.join(decode_online_snapshots(online, settings), "entity_id", "left")
        .withColumn(
            "differing",
            evaluate_once(differing_features(F.col("offline"), F.col("online"))),
        )
        .withColumn("outcome", outcome)
        .drop("has_entry")
    )


def _comparison_columns(struct_col: str, prefix: str = "") -> list[Column]:
    return [
        round_for_comparison(F.col(struct_col), feature).alias(prefix + feature)
        for feature in FEATURE_COLUMNS
    ]


def find_mismatches(
    history: DataFrame, online: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find entities whose online features differ from their latest snapshot, with the values from both stores."""
    comparison = compare_stores(get_latest_offline(history), online, settings)
    return comparison.filter("outcome = 'mismatch'").select(
        "entity_id",
        F.array_join("differing", ",").alias("differing"),
        *_comparison_columns("offline", "offline_"),
        *_comparison_columns("online", "online_"),
    )


def summarize_reconciliation(
    history: DataFrame, online: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with outcome counts across all entities and the first few ``mismatches``.

    An entity missing from the online store is not a mismatch, since lookups fall back to the history.
    """
    comparison = compare_stores(get_latest_offline(history), online, settings)
    example = F.struct(
        "entity_id",
        *(
            F.struct(*_comparison_columns(store)).alias(store)
            for store in ("offline", "online")
        ),
    )
    # Every row is counted under a null example, and each mismatch also emits an example row. Nulls sort
    # first, so one small top-k returns both the counts and the examples, and the stores are scanned once.
    example_array = F.when(
        F.col("outcome") == "mismatch", F.array(F.lit(None), example)
    )
    outcome_counts = (
        comparison.select("outcome", F.explode_outer(example_array).alias("example"))
        .groupBy("example", "outcome")
        .count()
    )

    def count_outcomes(*outcomes: str) -> Column:
        return zero_if_null(
            F.sum(
                F.when(
                    F.isnull("example") & F.col("outcome").isin(*outcomes),
                    F.col("count"),
                )
            )
        )

    totals = (
        outcome_counts.orderBy("example")
        .limit(len(OUTCOMES) + MAX_MISMATCH_EXAMPLES)
        .agg(
            count_outcomes(*OUTCOMES).alias("checked_entities"),
            count_outcomes("mismatch", "match").alias("online_entities_found"),
            count_outcomes("corrupt").alias("undecodable"),
            count_outcomes("mismatch").alias("mismatch_count"),
            F.slice(
                F.sort_array(F.collect_list("example")), 1, MAX_MISMATCH_EXAMPLES
            ).alias("mismatches"),
        )
    )
    status = F.expr(
        "CASE WHEN checked_entities = 0 THEN 'empty'"
        " WHEN online_entities_found = 0 THEN 'skipped'"
        " WHEN mismatch_count > 0 THEN 'mismatch' ELSE 'ok' END"
    )
    return totals.select(status.alias("status"), "*")


def spot_check(
    history: DataFrame,
    online: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    max_entities: int = SPOT_CHECK_ENTITIES,
) -> DataFrame:
    """Reconcile the first ``max_entities`` entities by id. The filter is pushed down to the scans of both stores."""
    first_entities = (
        history.select("entity_id").distinct().orderBy("entity_id").limit(max_entities)
    )
    entity_ids = [entity_id for (entity_id,) in first_entities.collect()]
    offline = get_latest_offline(history.filter(F.col("entity_id").isin(entity_ids)))
    online_entries = online.filter(
        F.col("store_key").isin(
            [settings.key_prefix + entity_id for entity_id in entity_ids]
        )
    )
    check_order = F.array_position(
        F.lit(entity_ids).cast("array<string>"), F.col("entity_id")
    )
    return compare_stores(offline, online_entries, settings).select(
        "entity_id",
        check_order.cast("int").alias("check_order"),
        "outcome",
        F.col("offline.as_of_ts").alias("offline_as_of_ts"),
        F.col("online.as_of_ts").alias("online_as_of_ts"),
    )


def find_online_repairs(
    history: DataFrame, online: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the latest snapshots that need writing to the online store, each with its key and ``reason``.

    Online values newer than the history are skipped, since their snapshots may not have been written yet.
    """
    reason = F.expr(
        "CASE WHEN outcome IN ('missing', 'corrupt') THEN outcome"
        " WHEN online.as_of_ts < offline.as_of_ts THEN 'stale'"
        " WHEN online.as_of_ts = offline.as_of_ts AND outcome = 'mismatch' THEN 'drifted' END"
    )
    classified = compare_stores(get_latest_offline(history), online, settings).select(
        store_key(settings),
        "entity_id",
        reason.alias("reason"),
        "offline.*",
        F.col("online.as_of_ts").alias("old_as_of_ts"),
    )
    return classified.filter("reason IS NOT NULL")


def compute_store_coverage(
    events: DataFrame,
    history: DataFrame,
    online: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count entities by the combination of stores that contain them, to expose gaps and orphans."""
    flags = ["in_events", "in_offline", "in_latest_run", "in_online"]
    in_latest_run = F.col("as_of_ts") == instant(newest(history, "as_of_ts"))
    store_memberships = union_by_name(
        events.selectExpr("entity_id", "true AS in_events").filter(
            "entity_id IS NOT NULL"
        ),
        history.select(
            "entity_id",
            F.lit(True).alias("in_offline"),
            in_latest_run.alias("in_latest_run"),
        ),
        filter_entries_by_prefix(online, settings).selectExpr(
            "entity_id", "true AS in_online"
        ),
    )
    entity_flags = store_memberships.groupBy("entity_id").agg(
        *(F.max(flag).alias(flag) for flag in flags)
    )
    by_flags = entity_flags.fillna(False).groupBy(*flags)
    return by_flags.agg(
        F.count("*").alias("entities"), F.min("entity_id").alias("example_entity")
    )
