"""Labels and training sets.

:func:`compute_lifetime_labels` uses all of an entity's events, including those used to compute its
features. These labels are descriptive and cause target leakage in a model. Use
:func:`with_forward_labels` for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions import money
from featureloom.functions.numbers import zero_if_null, safe_ratio
from featureloom.functions.times import DAY, interval, to_micros
from featureloom.operators.timeline import (
    TIME_COL,
    add_cumulative_aggregates,
    compute_timeline_slices,
    spans_to_deltas,
)
from featureloom.plans.features import (
    resolve_anchor,
    filter_attributable,
    is_event_type,
)
from featureloom.plans.history import get_latest_snapshots
from featureloom.plans.point_in_time import (
    DAY_MICROS,
    ENTITY_KEYS,
    join_snapshots_as_of_request,
)
from featureloom.schemas import PURCHASE

FORWARD_LABEL_COLUMNS = ("purchased_next_24h", "purchase_value_next_24h")


def compute_lifetime_labels(events: DataFrame) -> DataFrame:
    """Compute a purchase flag and the sum of prices across all events for each entity.

    The ``24h`` in the column names is kept for backward compatibility; no time window is applied.
    """
    by_entity = events.filter("entity_id IS NOT NULL").groupBy("entity_id")
    return by_entity.agg(
        (F.count_if(is_event_type(PURCHASE)) > 0).cast("long").alias("purchased_24h"),
        money.sum_of(F.col("price"), F.round).alias("purchase_value_24h_label"),
    )


def build_latest_training_set(history: DataFrame, events: DataFrame) -> DataFrame:
    """Join each entity's latest snapshot to its lifetime labels, defaulting to 0 if it has no events."""
    labelled = get_latest_snapshots(history).join(
        compute_lifetime_labels(events), "entity_id", "left"
    )
    label_cols = ["purchased_24h", "purchase_value_24h_label"]
    return labelled.fillna(0, label_cols).select(*schemas.TRAINING_ROW_SCHEMA.names)


def summarize_training_set(
    training_set: DataFrame, label_col: str = "purchased_24h"
) -> DataFrame:
    """Return one row with the row count, positive label count and rate, and latest ``as_of_ts``."""
    row_count = F.count("*")
    positive_count = zero_if_null(F.sum(label_col))
    return training_set.agg(
        row_count.alias("row_count"),
        positive_count.alias("positive_labels"),
        safe_ratio(positive_count, row_count).alias("label_rate"),
        F.max("as_of_ts").alias("as_of_ts"),
    )


def _with_reversed_time(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the negated timestamp as ``TIME_COL`` so that later rows sort first."""
    return df.withColumn(TIME_COL, -to_micros(F.col(timestamp_col)))


def with_forward_labels(
    observations: DataFrame,
    events: DataFrame,
    timestamp_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Label each observation with its entity's purchases in ``(timestamp_col, timestamp_col + 24h]``.

    Adds ``purchases``, ``first_purchase_ts`` and the :data:`FORWARD_LABEL_COLUMNS`. Cumulative
    aggregates avoid a many-to-many join, so an entity may have any number of observations and
    purchases. ``sample_from`` is an optional DataFrame for skew sampling that has the same hot keys
    as ``observations`` but is cheaper to read.
    """
    purchases = _with_reversed_time(
        filter_attributable(events).filter(is_event_type(PURCHASE)), "event_ts"
    )
    price_terms = money.split_sum_terms(
        F.col("price"), money.count_required_limbs(purchases)
    )
    deltas = spans_to_deltas(
        purchases.withColumnRenamed("event_ts", "first_purchase_ts"),
        [*ENTITY_KEYS, "first_purchase_ts"],
        F.col(TIME_COL) + 1,
        F.col(TIME_COL) + DAY_MICROS,
        {"purchases": F.lit(1), **price_terms},
    )
    slices = compute_timeline_slices(
        ENTITY_KEYS,
        _with_reversed_time(sample_from or observations, timestamp_col),
        deltas,
    )
    aggregates = dict.fromkeys(["purchases", *price_terms], F.sum) | {
        "first_purchase_ts": F.min
    }
    aggregated = add_cumulative_aggregates(
        _with_reversed_time(observations, timestamp_col),
        deltas,
        ENTITY_KEYS,
        aggregates,
        slices,
    )
    has_purchase = zero_if_null("purchases") > 0
    return aggregated.select(
        *observations.columns,
        zero_if_null("purchases").alias("purchases"),
        has_purchase.cast("long").alias("purchased_next_24h"),
        money.total(list(price_terms), F.round).alias("purchase_value_next_24h"),
        F.when(has_purchase, F.col("first_purchase_ts")).alias("first_purchase_ts"),
    )


def is_label_window_complete(timestamp_col: str, latest_event_ts: Column) -> Column:
    """Check whether the full 24 hours after ``timestamp_col`` have been observed, making the label final."""
    return F.coalesce(
        F.col(timestamp_col) <= latest_event_ts - interval(DAY), F.lit(False)
    )


def compute_snapshot_labels(history: DataFrame, events: DataFrame) -> DataFrame:
    """Compute forward labels and a ``window_complete`` flag for each entity and snapshot time."""
    observations = history.select("entity_id", "as_of_ts").distinct()
    labelled = with_forward_labels(
        observations, events, "as_of_ts", sample_from=history
    )
    is_complete = is_label_window_complete("as_of_ts", resolve_anchor(events))
    return labelled.drop("first_purchase_ts").withColumn("window_complete", is_complete)


def build_request_training_set(
    requests: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Build a point-in-time correct training set from each request's snapshot and forward labels.

    Requests with no snapshot or an incomplete label window are excluded.
    """
    is_complete = is_label_window_complete("request_ts", resolve_anchor(events))
    eligible_requests = requests.select(*schemas.LOOKUP_REQUEST_SCHEMA.names).filter(
        is_complete & F.isnotnull("entity_id")
    )
    matched_requests = join_snapshots_as_of_request(eligible_requests, history).filter(
        "as_of_ts IS NOT NULL"
    )
    features = matched_requests.drop("last_active_ts", "age_seconds")
    labelled = with_forward_labels(
        features, events, "request_ts", sample_from=eligible_requests
    )
    return labelled.select(*features.columns, *FORWARD_LABEL_COLUMNS)
