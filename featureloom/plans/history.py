"""Queries over the offline snapshot history: deduplication, latest snapshots and change tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.numbers import MONEY_DECIMALS, RATIO_DECIMALS
from featureloom.operators.rows import get_latest_per_key
from featureloom.schemas import FEATURE_COLUMNS, SNAPSHOT_SCHEMA, SNAPSHOT_KEY

# The number of decimal places each feature is rounded to before comparison.
_COMPARED_DECIMALS = {
    "purchase_value_24h": MONEY_DECIMALS,
    "click_to_impression_ratio_24h": RATIO_DECIMALS,
    "dominant_category_share": RATIO_DECIMALS,
}
_SHORT_NAMES = dict(
    zip(FEATURE_COLUMNS, ["clicks", "sessions", "value", "ratio", "category", "share"])
)


def deduplicate_snapshots(history: DataFrame) -> DataFrame:
    """Keep one row per entity, anchor and version, preferring the latest activity, then the last row."""
    return get_latest_per_key(
        history, SNAPSHOT_KEY, schemas.SNAPSHOT_DEDUP_ORDER
    ).select(*SNAPSHOT_SCHEMA.names)


def filter_current_version(history: DataFrame) -> DataFrame:
    """Return the snapshots of the production feature version, after :func:`deduplicate_snapshots`."""
    return deduplicate_snapshots(
        history.filter(F.col("feature_version") == schemas.FEATURE_VERSION)
    )


def get_latest_snapshots(history: DataFrame) -> DataFrame:
    """Return each entity's latest snapshot of any version, even if an older one was written after it."""
    return get_latest_per_key(
        history, ["entity_id"], schemas.SNAPSHOT_RECENCY_ORDER
    ).select(*SNAPSHOT_SCHEMA.names)


def get_latest_entity_snapshot(history: DataFrame, entity_id: str) -> DataFrame:
    """Return one entity's latest snapshot, if any. The filter is pushed down and no shuffle is needed."""
    entity_history = history.filter(F.col("entity_id") == entity_id)
    return (
        entity_history.orderBy(*map(F.desc, schemas.SNAPSHOT_RECENCY_ORDER))
        .limit(1)
        .select(*SNAPSHOT_SCHEMA.names)
    )


def round_for_comparison(snapshot: Column, feature: str) -> Column:
    """Return a feature of the ``snapshot`` struct, rounded to its comparison precision."""
    decimals = _COMPARED_DECIMALS.get(feature)
    return F.bround(snapshot[feature], decimals) if decimals else snapshot[feature]


def differing_features(left: Column, right: Column) -> Column:
    """Return the names of the features that differ between two structs, or null if either struct is null."""
    diff_names = (
        F.when(
            ~round_for_comparison(left, feature).eqNullSafe(
                round_for_comparison(right, feature)
            ),
            feature,
        )
        for feature in FEATURE_COLUMNS
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.array_compact(F.array(*diff_names))
    )


def difference_counts(diff_names: Column) -> list[Column]:
    """Build aggregates over :func:`differing_features` that count differing rows overall and per feature."""
    per_feature_counts = (
        F.count_if(F.array_contains(diff_names, feature)).alias(f"{short_name}_diffs")
        for feature, short_name in _SHORT_NAMES.items()
    )
    return [
        F.count_if(F.array_size(diff_names) > 0).alias("differing"),
        *per_feature_counts,
    ]


def build_change_ranges(history: DataFrame) -> DataFrame:
    """Collapse the history into SCD Type 2 ranges over which an entity's feature values are unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the last range.
    """
    # Deduplication leaves one row per entity, run and version, so duplicates cannot skew this window.
    partition_window = Window.partitionBy("entity_id", "feature_version")
    ordered_window = partition_window.orderBy("as_of_ts")
    feature_struct = F.struct(*FEATURE_COLUMNS)
    flagged = deduplicate_snapshots(history).select(
        "*",
        (~feature_struct.eqNullSafe(F.lag(feature_struct).over(ordered_window))).alias(
            "starts_range"
        ),
        F.row_number().over(ordered_window).alias("position"),
        F.count("*").over(partition_window).alias("length"),
    )
    next_position = F.coalesce(
        F.lead("position").over(ordered_window), F.col("length") + 1
    )
    return flagged.filter("starts_range").select(
        "entity_id",
        "feature_version",
        F.col("as_of_ts").alias("valid_from"),
        F.lead("as_of_ts").over(ordered_window).alias("valid_to"),
        (next_position - F.col("position")).alias("snapshots"),
        *FEATURE_COLUMNS,
    )


def compare_feature_versions(history: DataFrame) -> DataFrame:
    """For each run of a trial version, count the entities whose features differ from the current version."""
    snapshots = deduplicate_snapshots(history).select(
        *SNAPSHOT_KEY, F.struct(*FEATURE_COLUMNS).alias("trial")
    )
    is_current = F.col("feature_version") == schemas.FEATURE_VERSION
    baseline = snapshots.filter(is_current).selectExpr(
        "entity_id", "as_of_ts", "trial AS baseline"
    )
    return (
        snapshots.filter(~is_current)
        .join(baseline, ["entity_id", "as_of_ts"], "left")
        .withColumn("names", differing_features(F.col("trial"), F.col("baseline")))
        .groupBy("as_of_ts", "feature_version")
        .agg(
            F.count("*").alias("entities"),
            F.count("names").alias("paired"),
            *difference_counts(F.col("names")),
        )
    )
