"""Point-in-time features, either looked up from stored snapshots or recomputed from events.

A *probe* is any row with an ``entity_id`` and a timestamp. The cost is that of sorting events and probes
once, regardless of how many of the probes' windows overlap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions import money
from featureloom.functions.numbers import MONEY_DECIMALS, safe_ratio
from featureloom.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_to,
    seconds_between,
    to_micros,
)
from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import SliceBoundaries
from featureloom.operators.spans import aggregate_open_spans
from featureloom.operators.timeline import (
    TIME_COL,
    add_cumulative_aggregates,
    aggregate_by,
    as_of_join,
    compute_timeline_slices,
    spans_to_deltas,
)
from featureloom.plans.features import (
    filter_attributable,
    is_event_type,
    purchase_price,
)
from featureloom.schemas import CLICK, PAGE_VIEW, PURCHASE

ENTITY_KEYS = ["entity_id"]
HOUR_MICROS = HOUR // MICROSECOND
DAY_MICROS = DAY // MICROSECOND

_COUNT_COLUMNS = ["clicks_1h", "sessions_24h", "_clicks", "_views"]


def with_timeline_time(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``TIME_COL``, holding ``timestamp_col`` as epoch microseconds."""
    return df.withColumn(TIME_COL, to_micros(F.col(timestamp_col)))


def build_spend_terms(events: DataFrame) -> dict[str, Column]:
    """Split the purchase price into summable terms, using as many limbs as the prices in ``events`` need."""
    return money.split_sum_terms(purchase_price(), money.count_required_limbs(events))


def build_24h_amounts(spend_terms: Mapping[str, Column]) -> dict[str, Column]:
    """Build the columns for an event's contribution to each 24-hour rolling sum."""
    flags = {
        "weight": F.isnotnull("category"),
        "_clicks": is_event_type(CLICK),
        "_views": is_event_type(PAGE_VIEW),
    }
    return {name: flag.cast("long") for name, flag in flags.items()} | dict(spend_terms)


def _build_event_spans(
    events: DataFrame, spend_terms: Mapping[str, Column], merge: bool
) -> DataFrame:
    """Build a 24-hour span for each event and an additional one-hour span for each click."""
    amounts = build_24h_amounts(spend_terms)
    span_starts = events.select(
        *ENTITY_KEYS,
        F.col(TIME_COL).alias("start"),
        F.col("category").alias("value"),
        F.col("event_ts").alias("first"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    if merge:
        aggregations = dict.fromkeys(amounts, F.sum) | {"first": F.min}
        span_starts = aggregate_by(
            span_starts, [*ENTITY_KEYS, "start", "value"], aggregations
        )
    exploded = span_starts.selectExpr(
        "*", "explode(if(_clicks > 0, array(true, false), array(true))) AS is_day"
    )
    return exploded.selectExpr(
        *ENTITY_KEYS,
        "start",
        f"start + if(is_day, {DAY_MICROS}, {HOUR_MICROS}) AS end",
        *(
            f"if(is_day, {name}, NULL) AS {name}"
            for name in ["value", "first", *amounts]
        ),
        "if(is_day, NULL, _clicks) AS clicks_1h",
    )


def _build_session_spans(events: DataFrame) -> DataFrame:
    """Build the spans during which a session has an event in the window, so a sum counts distinct sessions.

    A session's events within one calendar day form one contiguous span. Each day's span starts
    after the previous one ends, so the spans of a session never overlap.
    """
    session_days = (
        events.filter("session_id IS NOT NULL")
        .groupBy(
            *ENTITY_KEYS, "session_id", floor_to(F.col(TIME_COL), DAY).alias("day")
        )
        .agg(
            F.min(TIME_COL).alias("first"), (F.max(TIME_COL) + DAY_MICROS).alias("end")
        )
    )
    previous_end = F.lag("end").over(
        Window.partitionBy(*ENTITY_KEYS, "session_id").orderBy("day")
    )
    start = F.greatest("first", previous_end + 1).alias("start")
    return session_days.select(*ENTITY_KEYS, start, "end", F.expr("1L AS sessions_24h"))


def compute_timeline_features(
    probes: DataFrame,
    events: DataFrame,
    slices: SliceBoundaries,
    *,
    merge: bool = False,
) -> DataFrame:
    """Add the six features to ``probes``, computed from attributable ``events``.

    Both inputs need the column added by :func:`with_timeline_time`. ``merge`` pre-aggregates events
    with the same entity and timestamp, which is faster when there are many of them.
    """
    session_spans = _build_session_spans(events)
    if merge:
        session_spans = aggregate_by(
            session_spans, [*ENTITY_KEYS, "start", "end"], {"sessions_24h": F.sum}
        )
    spend_terms = build_spend_terms(events)
    return compute_span_features(
        probes,
        union_by_name(_build_event_spans(events, spend_terms, merge), session_spans),
        list(spend_terms),
        slices,
    )


def compute_span_features(
    probes: DataFrame,
    spans: DataFrame,
    spend_columns: Sequence[str],
    slices: SliceBoundaries,
    *extra_count_columns: str,
) -> DataFrame:
    """Add ``extra_count_columns`` and the six features by aggregating the ``spans`` open at each probe's time."""
    features = aggregate_open_spans(
        probes, spans, [*extra_count_columns, *_COUNT_COLUMNS, *spend_columns], slices
    ).withColumns(
        {
            "purchase_value_24h": money.total(spend_columns),
            "click_to_impression_ratio_24h": safe_ratio(
                F.col("_clicks"), F.col("_views")
            ),
            "dominant_category": F.col("mode"),
            "dominant_category_share": safe_ratio(
                F.col("mode_weight"), F.col("weight")
            ),
        }
    )
    return features.select(
        *probes.columns, *extra_count_columns, *schemas.FEATURE_COLUMNS
    )


def compute_features_as_of(
    probes: DataFrame, events: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the six features as of each probe's ``timestamp_col``, dropping probes with no entity or timestamp."""
    timed_probes = with_timeline_time(
        probes.dropna(subset=[*ENTITY_KEYS, timestamp_col]), timestamp_col
    )
    timed_events = with_timeline_time(filter_attributable(events), "event_ts")
    span_endpoints = _build_event_spans(timed_events, {}, merge=False).withColumn(
        TIME_COL, F.explode(F.array("start", "end"))
    )
    return compute_timeline_features(
        timed_probes,
        timed_events,
        compute_timeline_slices(ENTITY_KEYS, timed_probes, span_endpoints),
    ).drop(TIME_COL)


def compute_activity_as_of(
    probes: DataFrame, events: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add ``clicks_1h``, ``sessions_24h`` and ``purchase_value_24h`` as of each probe's ``timestamp_col``.

    These are plain sums, so unlike :func:`compute_features_as_of` this runs entirely in the JVM.
    """
    timed_probes = with_timeline_time(probes, timestamp_col)
    timed_events = with_timeline_time(filter_attributable(events), "event_ts")
    event_time = F.col(TIME_COL)
    spend_terms = build_spend_terms(events)
    deltas = union_by_name(
        spans_to_deltas(
            timed_events.filter(is_event_type(CLICK)),
            ENTITY_KEYS,
            event_time,
            event_time + HOUR_MICROS,
            {"clicks_1h": F.lit(1)},
        ),
        spans_to_deltas(
            timed_events.filter(is_event_type(PURCHASE)),
            ENTITY_KEYS,
            event_time,
            event_time + DAY_MICROS,
            spend_terms,
        ),
        spans_to_deltas(
            _build_session_spans(timed_events),
            ENTITY_KEYS,
            F.col("start"),
            F.col("end"),
            {"sessions_24h": F.lit(1)},
        ),
    )
    slices = compute_timeline_slices(
        ENTITY_KEYS,
        timed_probes,
        spans_to_deltas(
            timed_events, ENTITY_KEYS, event_time, event_time + DAY_MICROS, {}
        ),
    )
    count_columns = ["clicks_1h", "sessions_24h"]
    running_totals = add_cumulative_aggregates(
        timed_probes,
        deltas,
        ENTITY_KEYS,
        dict.fromkeys([*count_columns, *spend_terms], F.sum),
        slices,
    )
    purchase_value = money.total(list(spend_terms)).alias("purchase_value_24h")
    return running_totals.fillna(0, count_columns).select(
        *probes.columns, *count_columns, purchase_value
    )


def features_at_each_event(events: DataFrame) -> DataFrame:
    """Compute the entity's features as of each event's timestamp, including that event."""
    probes = filter_attributable(events).select("event_id", "entity_id", "event_ts")
    return compute_features_as_of(probes, events, "event_ts").drop("last_active_ts")


def join_snapshots_as_of_request(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request to the latest snapshot at or before ``request_ts`` and add the snapshot's age.

    Unmatched requests are kept, with null snapshot columns.
    """
    snapshots = history.select(*schemas.STORED_SNAPSHOT_SCHEMA.names)
    joined = as_of_join(
        requests, snapshots, ENTITY_KEYS, "request_ts", schemas.SNAPSHOT_RECENCY_ORDER
    )
    age = seconds_between(F.col("as_of_ts"), F.col("request_ts"))
    return joined.select(
        *requests.columns, *schemas.SNAPSHOT_FIELDS, age.alias("age_seconds")
    )


def training_serving_skew(
    requests: DataFrame, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare the stored features available to each request with features recomputed at request time."""
    compared_features = ["clicks_1h", "sessions_24h", "purchase_value_24h"]
    valid_requests = requests.dropna(subset=["entity_id", "request_ts"])
    stored = join_snapshots_as_of_request(valid_requests, history).filter(
        "as_of_ts IS NOT NULL"
    )
    fresh = compute_activity_as_of(valid_requests, events, "request_ts").select(
        "request_id", *compared_features
    )
    prefixed_dfs = [
        df.withColumnsRenamed({name: f"{prefix}_{name}" for name in compared_features})
        for prefix, df in {"stored": stored, "fresh": fresh}.items()
    ]
    is_skewed = F.expr(
        "stored_clicks_1h != fresh_clicks_1h OR stored_sessions_24h != fresh_sessions_24h"
        f" OR bround(stored_purchase_value_24h, {MONEY_DECIMALS}) != fresh_purchase_value_24h"
    )
    comparison_columns = [
        f"{prefix}_{name}"
        for name in compared_features
        for prefix in ("stored", "fresh")
    ]
    return (
        prefixed_dfs[0]
        .join(prefixed_dfs[1], "request_id")
        .select(
            *schemas.LOOKUP_REQUEST_SCHEMA.names,
            "as_of_ts",
            *comparison_columns,
            is_skewed.alias("skewed"),
        )
    )
