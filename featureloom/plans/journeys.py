"""Visitor journey features: sessions, identity resolution and page transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import zero_if_null
from featureloom.functions.times import seconds_between, to_micros
from featureloom.operators.absorption import (
    MAX_BLOCK_STATES,
    compute_absorption_probabilities,
)
from featureloom.operators.components import connected_components
from featureloom.operators.skew import SliceBoundaries, salted_lookup_join
from featureloom.operators.timeline import aggregate_preceding_rows
from featureloom.plans.features import (
    filter_attributable,
    count_event_type,
    is_event_type,
    purchase_value,
)
from featureloom.schemas import CLICK, PURCHASE
from featureloom.sources.scratch import staged

# Placeholder IDs shared by many unrelated visitors, and therefore excluded from entity linking.
SHARED_IDS = ("", "guest")


def compute_session_features(events: DataFrame) -> DataFrame:
    """Return one row per entity and session. Uses the producer's session IDs, with no inactivity timeout."""
    valid_events = filter_attributable(events).filter("session_id IS NOT NULL")
    sessions = valid_events.groupBy("entity_id", "session_id").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count("*").alias("events"),
        count_event_type(CLICK).alias("clicks"),
        count_event_type(PURCHASE).alias("purchases"),
        purchase_value().alias("purchase_value"),
        F.min(F.struct("event_ts", "event_id", "page"))["page"].alias("entry_page"),
    )
    order_by = [to_micros(F.col("start_ts")), F.col("session_id")]
    # Slice boundaries that balance an entity's events also balance its sessions, and need no shuffle to compute.
    slices = SliceBoundaries.measure(
        valid_events.withColumnRenamed("event_ts", "start_ts"), ["entity_id"], order_by
    )
    session_starts = sessions.withColumn("previous_start", F.col("start_ts"))
    with_previous = aggregate_preceding_rows(
        session_starts, ["entity_id"], order_by, {"previous_start": F.max}, slices
    )
    gap_seconds = seconds_between(F.col("previous_start"), F.col("start_ts"))
    return with_previous.select(
        *sessions.columns, gap_seconds.alias("seconds_since_previous")
    )


def link_entities(
    events: DataFrame, shared_ids: Sequence[str] = SHARED_IDS
) -> DataFrame:
    """Assign each entity to the group of IDs it is transitively connected to through shared sessions.

    Each session adds an edge from each of its entities to its smallest entity ID, avoiding all-pairs edges.
    """
    identified_events = events.filter(
        F.isnotnull("entity_id") & ~F.col("entity_id").isin(list(shared_ids))
    )
    session_entities = staged(
        identified_events.filter("session_id != ''")
        .select("session_id", "entity_id")
        .distinct()
    )
    session_hubs = session_entities.groupBy("session_id").agg(
        F.min("entity_id").alias("hub"), F.count("*").alias("n")
    )
    edges = salted_lookup_join(
        session_entities, session_hubs.filter("n > 1"), ["session_id"], "inner"
    )
    components = connected_components(edges.select("entity_id", "hub"))

    entities = staged(
        identified_events.groupBy("entity_id")
        .count()
        .join(components.withColumnRenamed("node", "entity_id"), "entity_id", "left")
        .selectExpr("entity_id", "coalesce(component, entity_id) AS group_id", "count")
    )
    group_stats = entities.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("count").alias("group_events")
    )
    enriched = salted_lookup_join(entities, group_stats, ["group_id"])
    return enriched.select("entity_id", "group_id", "group_size", "group_events")


def _count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from page ``source`` to page ``target``, up to each session's first purchase.

    ``source`` is null at the start of a session, and ``target`` is null for the purchase.
    """
    session_keys = ["entity_id", "session_id"]
    is_valid = (
        "event_ts IS NOT NULL AND entity_id != '' AND session_id != '' AND page != ''"
    )
    order_by = [to_micros(F.col("event_ts")), F.col("event_id")]
    page_events = events.filter(is_valid).select(
        *session_keys,
        "event_ts",
        "event_id",
        F.when(is_event_type(PURCHASE), None).otherwise(F.col("page")).alias("target"),
        F.struct("event_ts", "event_id", "page").alias("previous"),
        is_event_type(PURCHASE).alias("purchased"),
    )
    with_previous = aggregate_preceding_rows(
        page_events, session_keys, order_by, {"previous": F.max, "purchased": F.max}
    )
    until_purchase = with_previous.filter("purchased IS NOT TRUE")
    return until_purchase.groupBy(
        F.col("previous.page").alias("source"), "target"
    ).count()


def compute_page_purchase_probability(
    events: DataFrame, block_size: int = MAX_BLOCK_STATES
) -> DataFrame:
    """For each page, compute the probability that a session on it eventually makes a purchase.

    Sessions are modelled as an absorbing Markov chain over pages that ends in a purchase or an exit.
    """
    transitions = staged(_count_page_transitions(events))
    # Every arrival at a page is followed by one transition; arrivals with none recorded are exits.
    inbound = transitions.groupBy(F.col("target").alias("page")).agg(
        F.sum("count").alias("moves")
    )
    outbound = transitions.groupBy(F.col("source").alias("page")).agg(
        F.sum("count").alias("onward"),
        F.expr("sum(count) FILTER (WHERE target IS NULL) AS bought"),
    )
    pages = staged(
        inbound.filter("page IS NOT NULL")
        .join(outbound, "page", "left")
        .select(
            "page",
            "moves",
            zero_if_null("bought").alias("direct_purchases"),
            (F.col("moves") - zero_if_null("onward")).alias("exits"),
        )
    )
    states = pages.selectExpr(
        "page AS state",
        "moves AS weight",
        "direct_purchases / moves AS win",
        "exits / moves AS loss",
    )
    page_transitions = transitions.dropna().withColumnRenamed("source", "state")
    weighted = salted_lookup_join(page_transitions, states, ["state"])
    transition_probs = staged(
        weighted.selectExpr("state", "target", "count / weight AS share")
    )
    purchase_probs = compute_absorption_probabilities(
        states, transition_probs, block_size
    )
    return pages.join(
        purchase_probs.selectExpr("state AS page", "chance AS purchase_chance"), "page"
    )
