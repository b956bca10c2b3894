"""Rolling features as of each request, computed from the events ingested by the request time.

Most entities have only a few requests, so their events are joined directly to the request timestamps.
The rest use a timeline ordered by ingestion time. An event counts from its ingestion until a newer event
arrives and advances the entity's window past it, so each event is one span regardless of the request count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions import money
from featureloom.functions.times import DAY, to_micros
from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import HIGHEST, HotKeys, salted_lookup_join
from featureloom.operators.timeline import (
    TIME_COL,
    add_cumulative_aggregates,
    aggregate_preceding_rows,
    compute_timeline_slices,
)
from featureloom.plans.features import in_window, is_event_type, compute_window_features
from featureloom.plans.point_in_time import (
    DAY_MICROS,
    ENTITY_KEYS,
    HOUR_MICROS,
    build_24h_amounts,
    compute_span_features,
    build_spend_terms,
    with_timeline_time,
)
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged

_END_OF_TIME = HIGHEST - 1
# Up to this many requests per entity, joining them to its events is cheaper than sorting timelines.
_MAX_JOINED_REQUESTS = 32


def _stays(events: DataFrame, anchored: DataFrame) -> DataFrame:
    """Return each event's ``start`` and ``end`` in the 24-hour window (``is_day``) and, for clicks, the 1-hour window.

    A span ends just before the first ``anchored`` request whose window has advanced past the event.
    """
    event_micros = to_micros(F.col("event_ts"))
    ingested_micros = to_micros(F.col("ingested_at"))
    is_day_flags = F.when(is_event_type(schemas.CLICK), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    window_micros = F.when(F.col("is_day"), DAY_MICROS).otherwise(HOUR_MICROS)
    # Negate the times so that anchors more than one window length after the event sort before it.
    probes = events.withColumn("is_day", F.explode(is_day_flags)).withColumn(
        TIME_COL, -(event_micros + window_micros + 1)
    )
    reversed_anchors = anchored.select(
        *ENTITY_KEYS,
        (-to_micros(F.col("as_of_ts"))).alias(TIME_COL),
        F.col(TIME_COL).alias("displaced"),
    )
    with_expiry = add_cumulative_aggregates(
        probes, reversed_anchors, ENTITY_KEYS, {"displaced": F.min}
    )
    spans = with_expiry.withColumns(
        {
            "start": ingested_micros,
            "end": F.coalesce(F.col("displaced") - 1, F.lit(_END_OF_TIME)),
        }
    )
    return spans.filter("start <= end").drop(TIME_COL, "displaced")


def _build_session_spans(event_spans: DataFrame, work_dir: Location) -> DataFrame:
    """Build non-overlapping spans covering the times when a session has an event in the window."""
    session_keys = [*ENTITY_KEYS, "session_id"]
    spans = (
        event_spans.filter("session_id IS NOT NULL")
        .groupBy(*session_keys, "start")
        .agg(F.max("end").alias("end"))
    )
    spans = staged(spans, work_dir)
    with_coverage = aggregate_preceding_rows(
        spans.withColumn("covered", F.col("end")),
        session_keys,
        [F.col("start")],
        {"covered": F.max},
    )
    trimmed = with_coverage.selectExpr(
        *ENTITY_KEYS,
        "greatest(start, covered + 1) AS start",
        "end",
        "1L AS sessions_24h",
    )
    return trimmed.filter("start <= end")


def _compute_via_timeline(
    requests: DataFrame,
    events: DataFrame,
    spent: Mapping[str, Column],
    work_dir: Location,
) -> DataFrame:
    """Add features to ``requests`` using a timeline, which sorts the requests and ``events`` a few times."""
    arrivals = with_timeline_time(events, "ingested_at").withColumnRenamed(
        "event_ts", "as_of_ts"
    )
    anchored = staged(
        add_cumulative_aggregates(
            with_timeline_time(requests, "request_ts"),
            arrivals,
            ENTITY_KEYS,
            {"as_of_ts": F.max},
        ),
        work_dir,
    )
    probes = anchored.filter("as_of_ts IS NOT NULL")

    event_spans = staged(_stays(events, probes), work_dir)
    is_day = F.col("is_day")
    amounts = build_24h_amounts(spent) | {
        "events_24h": F.expr("1L"),
        "value": F.col("category"),
        "first": F.col("event_ts"),
    }
    amounts_24h = {name: F.when(is_day, amount) for name, amount in amounts.items()}
    with_amounts = event_spans.withColumns(
        amounts_24h | {"clicks_1h": F.when(~is_day, F.expr("1L"))}
    )
    spans = union_by_name(
        with_amounts, _build_session_spans(event_spans.filter(is_day), work_dir)
    )

    slices = compute_timeline_slices(
        ENTITY_KEYS,
        probes,
        event_spans.withColumn(TIME_COL, F.explode(F.array("start", "end"))),
    )
    return union_by_name(
        compute_span_features(probes, spans, list(spent), slices, "events_24h"),
        anchored.filter("as_of_ts IS NULL"),
    )


def _compute_via_join(
    requests: DataFrame,
    events: DataFrame,
    spent: Mapping[str, Column],
    hot: HotKeys,
    work_dir: Location,
) -> DataFrame:
    """Add features to ``requests`` for entities with few requests. ``hot`` holds the hot keys of ``events``."""
    request_keys = [*ENTITY_KEYS, "request_ts"]

    def join_ingested_events(request_times: DataFrame) -> DataFrame:
        return salted_lookup_join(
            events, request_times, ENTITY_KEYS, "inner", hot
        ).filter("ingested_at <= request_ts")

    anchors = staged(
        join_ingested_events(requests.select(request_keys))
        .groupBy(request_keys)
        .agg(F.max("event_ts").alias("as_of_ts")),
        work_dir,
    )
    window_events = join_ingested_events(anchors).filter(
        in_window(F.col("as_of_ts"), DAY)
    )
    return requests.join(
        compute_window_features(window_events, "request_ts", spent=spent),
        request_keys,
        "left",
    )


def compute_arrival_time_features(
    requests: DataFrame, events: DataFrame, work_dir: Location
) -> DataFrame:
    """Add ``source``, ``as_of_ts``, ``events_24h`` and the six features to ``requests`` that have a timestamp.

    Features use the attributable ``events`` ingested up to ``request_ts``, with windows ending at the latest of them.
    If there are none, the source is ``missing`` and the other added columns are null. ``work_dir`` must outlive the result.
    """
    keyed_requests = requests.dropna(subset=ENTITY_KEYS)
    hot = HotKeys.measure(events, ENTITY_KEYS)
    # Single-limb prices need no extra terms, and this filter lets the scan skip row groups with only such prices.
    spent = build_spend_terms(events.filter(money.exceeds_one_limb(F.col("price"))))
    frequent_counts = staged(
        keyed_requests.groupBy(ENTITY_KEYS)
        .count()
        .filter(F.col("count") > _MAX_JOINED_REQUESTS),
        work_dir,
    )
    parts = [requests.filter("entity_id IS NULL")]
    if not frequent_counts.isEmpty():
        frequent_entities = frequent_counts.select(ENTITY_KEYS)
        hot_request_keys = HotKeys.from_counts(frequent_counts, ENTITY_KEYS, "count")
        timeline_events = staged(
            salted_lookup_join(events, frequent_entities, ENTITY_KEYS, "semi", hot),
            work_dir,
        )
        parts.append(
            _compute_via_timeline(
                salted_lookup_join(
                    keyed_requests,
                    frequent_entities,
                    ENTITY_KEYS,
                    "semi",
                    hot_request_keys,
                ),
                timeline_events,
                spent,
                work_dir,
            )
        )
        keyed_requests = salted_lookup_join(
            keyed_requests, frequent_entities, ENTITY_KEYS, "anti", hot_request_keys
        )
    result = union_by_name(
        _compute_via_join(keyed_requests, events, spent, hot, work_dir), *parts
    )
    source = F.expr("if(as_of_ts IS NULL, 'missing', 'online') AS source")
    return result.select(
        *requests.columns, source, "as_of_ts", "events_24h", *schemas.FEATURE_COLUMNS
    )
