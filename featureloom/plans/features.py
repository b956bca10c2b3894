"""Entity features over trailing windows that end at a single anchor time.

Window bounds are inclusive. Unless a time is given, the anchor is the latest event time in the
whole table rather than the wall clock, so runs over the same events always give the same snapshots.
Everything here uses partial aggregation before the shuffle, so a hot entity costs no more than a
low-volume one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions import money
from featureloom.functions.numbers import zero_if_null, safe_ratio
from featureloom.functions.times import (
    DAY,
    HOUR,
    instant,
    interval,
    seconds_between,
    to_micros,
    is_within_window,
)
from featureloom.operators.rows import newest
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.operators.timeline import aggregate_preceding_rows
from featureloom.schemas import ADD_TO_CART, CLICK, PAGE_VIEW, PURCHASE
from featureloom.sources.scratch import staged

# The event columns required to compute entity features.
INPUT_COLUMNS = (
    "entity_id",
    "event_type",
    "event_ts",
    "session_id",
    "category",
    "price",
)
WINDOW_HOURS = (1, 24, 168)
# Up to this many anchors per day, exploding each event into its windows is cheaper than sorting timelines.
MAX_ANCHORS_PER_DAY = 4


def is_event_type(event_type: str) -> Column:
    """Return whether an event's type exactly matches ``event_type``."""
    return F.col("event_type") == event_type


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type in a group."""
    return F.count_if(is_event_type(event_type))


def purchase_price() -> Column:
    """Return the price for purchases and null for other events."""
    return F.when(is_event_type(PURCHASE), F.col("price"))


def purchase_value() -> Column:
    """Sum the purchase prices in a group, as a feature value."""
    return money.sum_of(purchase_price())


def filter_attributable(events: DataFrame) -> DataFrame:
    """Keep the events that can contribute to features: those with an entity ID and a timestamp."""
    return events.filter("entity_id IS NOT NULL AND event_ts IS NOT NULL")


def resolve_anchor(events: DataFrame, as_of: datetime | None = None) -> Column:
    """Return ``as_of`` as a literal, defaulting to the latest event time, including events with no entity."""
    return instant(as_of or newest(events, "event_ts"))


def in_window(anchor: Column, duration: timedelta) -> Column:
    """Return whether an event falls in the window of ``duration`` that ends at ``anchor``."""
    return is_within_window(F.col("event_ts"), anchor, duration)


def join_to_anchor_windows(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Join each event to every row of ``anchors`` whose 24-hour window ending at ``as_of_ts`` contains it.

    ``anchors`` is broadcast, so it must be a literal list. Each window spans two dates, which allows
    an equi-join on the date.
    """
    anchor_date = F.col("as_of_ts").cast("date")
    windows = anchors.withColumn(
        "_date", F.explode(F.array(anchor_date - 1, anchor_date))
    )
    dated_events = events.withColumn("_date", F.col("event_ts").cast("date"))
    return dated_events.join(F.broadcast(windows), "_date").filter(
        in_window(F.col("as_of_ts"), DAY)
    )


def frequency_sort_key(value_col: str) -> Column:
    """Build a sort key that orders by ``events`` descending, then by ``first_ts`` and value ascending."""
    return F.struct(
        (-F.col("events")).alias("minus_events"),
        "first_ts",
        F.col(value_col).alias("value"),
    )


def compute_window_features(
    window_events: DataFrame,
    *extra_keys: str,
    spent: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the six features, ``events_24h`` and ``last_in_window_ts`` per entity, anchor and ``extra_keys``.

    Each row of ``window_events`` has an ``as_of_ts`` whose 24-hour window contains the event. Grouping
    sets aggregate by category and by session in one pass, so neither is ever collected per entity.
    ``spent`` overrides the terms summed for the purchase value.
    """
    keys, spent = [
        "entity_id",
        "as_of_ts",
        *extra_keys,
    ], spent or money.split_group_sum_terms(purchase_price())
    grouping_sets = [[*keys, "category"], [*keys, "session_id"]]
    partial_aggs = window_events.groupingSets(
        grouping_sets, *keys, "category", "session_id"
    ).agg(
        (F.grouping("category") == 0).alias("by_category"),
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count_if(is_event_type(CLICK) & in_window(F.col("as_of_ts"), HOUR)).alias(
            "clicks_1h"
        ),
        count_event_type(CLICK).alias("clicks"),
        count_event_type(PAGE_VIEW).alias("views"),
        *(F.sum(term).alias(name) for name, term in spent.items()),
    )

    def sum_over_categories(name: str) -> Column:
        return F.expr(f"sum({name}) FILTER (WHERE by_category)")

    has_category = F.isnotnull("category")
    top_category = F.min(F.when(has_category, frequency_sort_key("category")))
    categorised_count = F.sum(F.when(has_category, F.col("events")))
    return partial_aggs.groupBy(*keys).agg(
        sum_over_categories("events").alias("events_24h"),
        F.max("last_ts").alias("last_in_window_ts"),
        sum_over_categories("clicks_1h").alias("clicks_1h"),
        F.count("session_id").alias("sessions_24h"),
        money.total([sum_over_categories(name) for name in spent]).alias(
            "purchase_value_24h"
        ),
        safe_ratio(sum_over_categories("clicks"), sum_over_categories("views")).alias(
            "click_to_impression_ratio_24h"
        ),
        top_category["value"].alias("dominant_category"),
        safe_ratio(-top_category["minus_events"], categorised_count).alias(
            "dominant_category_share"
        ),
    )


def to_snapshots(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Add the feature version and fill the null numeric features of idle entities with zero."""
    versioned = features.withColumn("feature_version", F.lit(schemas.FEATURE_VERSION))
    return versioned.fillna(0, list(schemas.NUMERIC_FEATURE_COLUMNS)).select(
        *schemas.SNAPSHOT_SCHEMA.names, *extra_cols
    )


def entity_features(
    events: DataFrame, as_of: datetime | None = None, activity: DataFrame | None = None
) -> DataFrame:
    """Compute one snapshot per entity seen up to ``as_of``, which defaults to the latest event time.

    Only the entity and timestamp columns are read for events before the window. ``activity`` can replace
    that history with any rows that include each entity's last ``event_ts``.
    """
    anchor = resolve_anchor(events, as_of)
    valid_events = filter_attributable(activity or events).filter(
        F.col("event_ts") <= anchor
    )
    entities = valid_events.groupBy("entity_id").agg(
        F.max("event_ts").alias("last_active_ts")
    )
    window_events = (
        filter_attributable(events)
        .filter(in_window(anchor, DAY))
        .withColumn("as_of_ts", anchor)
    )
    joined = entities.join(compute_window_features(window_events), "entity_id", "left")
    return to_snapshots(joined.withColumn("as_of_ts", anchor))


def windowed_counts(
    events: DataFrame, window_hours: Sequence[int] = WINDOW_HOURS
) -> DataFrame:
    """Compute counts and sums per entity and window length, with zeros for windows without events."""
    anchor = resolve_anchor(events)
    valid_events = filter_attributable(events)
    exploded_hours = F.explode(F.lit(sorted(set(window_hours))))
    totals = (
        valid_events.filter(in_window(anchor, max(window_hours) * HOUR))
        .withColumn("window_hours", exploded_hours)
        .filter(F.col("event_ts") >= anchor - F.col("window_hours") * interval(HOUR))
        .groupBy("entity_id", "window_hours")
        .agg(
            F.count("*").alias("events"),
            count_event_type(PAGE_VIEW).alias("page_views"),
            count_event_type(CLICK).alias("clicks"),
            count_event_type(ADD_TO_CART).alias("cart_adds"),
            count_event_type(PURCHASE).alias("purchases"),
            F.count_distinct("session_id").alias("sessions"),
            purchase_value().alias("purchase_value"),
            safe_ratio(count_event_type(CLICK), count_event_type(PAGE_VIEW)).alias(
                "click_ratio"
            ),
        )
    )
    spine = (
        valid_events.select("entity_id")
        .distinct()
        .withColumn("window_hours", exploded_hours)
    )
    return spine.join(totals, ["entity_id", "window_hours"], "left").fillna(0)


def compute_category_mix(events: DataFrame) -> DataFrame:
    """Rank each entity's categories over the last 24 hours; rank 1 is its dominant category."""
    window_events = filter_attributable(events).filter(
        in_window(resolve_anchor(events), DAY) & F.isnotnull("category")
    )
    by_category = window_events.groupBy("entity_id", "category")
    counts = staged(
        by_category.agg(
            F.count("*").alias("events"), F.min("event_ts").alias("first_ts")
        )
    )
    # Categories are free text, so their cardinality is unbounded for a hot entity.
    order_by = [-F.col("events"), to_micros(F.col("first_ts")), F.col("category")]
    ranked = aggregate_preceding_rows(
        counts.withColumn("ahead", F.lit(1)), ["entity_id"], order_by, {"ahead": F.sum}
    )
    totals = counts.groupBy("entity_id").agg(F.sum("events").alias("total"))
    return salted_lookup_join(
        ranked, totals, ["entity_id"], hot=HotKeys.measure(counts, ["entity_id"])
    ).select(
        *counts.columns,
        safe_ratio(F.col("events"), F.col("total")).alias("share"),
        (zero_if_null("ahead") + 1).cast("int").alias("category_rank"),
    )


def compute_entity_recency(events: DataFrame) -> DataFrame:
    """Compute the seconds from each entity's last event, click, cart add and purchase to the latest event overall."""
    anchor = resolve_anchor(events)

    def seconds_since_last(event_type: str) -> Column:
        return seconds_between(
            F.max(F.when(is_event_type(event_type), F.col("event_ts"))), anchor
        )

    by_entity = filter_attributable(events).groupBy("entity_id")
    return by_entity.agg(
        anchor.alias("as_of_ts"),
        F.min("event_ts").alias("first_active_ts"),
        F.max("event_ts").alias("last_active_ts"),
        seconds_between(F.max("event_ts"), anchor).alias("recency_seconds"),
        seconds_since_last(CLICK).alias("click_recency_seconds"),
        seconds_since_last(ADD_TO_CART).alias("cart_recency_seconds"),
        seconds_since_last(PURCHASE).alias("purchase_recency_seconds"),
    )


@dataclass(frozen=True)
class Feature:
    """A user-defined trailing-window feature.

    Attributes:
        aggregate: Any aggregate function that ignores nulls, such as ``F.count_distinct`` or ``money.sum_of``.
        value: The event column expression to aggregate.
        window: The lookback duration from the anchor.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    window: timedelta = DAY


def compute_custom_features(
    events: DataFrame,
    key: str,
    features: Mapping[str, Feature],
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute ``as_of_ts``, the named ``features`` and ``last_active_ts`` for each ``key`` seen up to the anchor.

    Idle keys get 0 for numeric features and null for all others.
    """
    anchor = resolve_anchor(events, as_of)
    valid_events = events.filter(F.isnotnull(key) & (F.col("event_ts") <= anchor))
    window_events = valid_events.filter(
        in_window(anchor, max(feature.window for feature in features.values()))
    )
    agg_exprs = (
        feature.aggregate(
            F.when(in_window(anchor, feature.window), feature.value)
        ).alias(name)
        for name, feature in features.items()
    )
    last_active = valid_events.groupBy(key).agg(
        F.max("event_ts").alias("last_active_ts")
    )
    joined = last_active.join(
        window_events.groupBy(key).agg(*agg_exprs), key, "left"
    ).fillna(0)
    return joined.select(key, anchor.alias("as_of_ts"), *features, "last_active_ts")


def compute_product_features(events: DataFrame) -> DataFrame:
    """Compute trailing-window features of every product ever seen, for ranking models."""
    features = {
        "clicks_1h": Feature(F.count_if, is_event_type(CLICK), HOUR),
        "cart_adds_24h": Feature(F.count_if, is_event_type(ADD_TO_CART)),
        "purchases_24h": Feature(F.count_if, is_event_type(PURCHASE)),
        "entities_24h": Feature(F.count_distinct, F.col("entity_id")),
        "purchase_value_24h": Feature(money.sum_of, purchase_price()),
    }
    ratio_inputs = {
        "clicks": Feature(F.count_if, is_event_type(CLICK)),
        "views": Feature(F.count_if, is_event_type(PAGE_VIEW)),
    }
    click_ratio = safe_ratio(F.col("clicks"), F.col("views")).alias(
        "click_to_impression_ratio_24h"
    )
    products = compute_custom_features(
        events, "product_id", features | ratio_inputs
    ).filter("product_id != ''")
    return products.select(
        "product_id", "as_of_ts", *features, click_ratio, "last_active_ts"
    )


@dataclass(frozen=True)
class EventMapping:
    """Maps an external event table to the featureloom schema so that the same features apply to it.

    Attributes:
        columns: Target column name to source column name. Unmapped input columns are null.
        types: Source event type to target event type. Unmapped types become null.
    """

    columns: Mapping[str, str]
    types: Mapping[str, str]

    def apply(self, source_df: DataFrame) -> DataFrame:
        """Project ``source_df`` to the :data:`INPUT_COLUMNS` and translate its event types."""
        null_defaults = {
            name: F.lit(None).cast(schemas.EVENT_SCHEMA[name].dataType)
            for name in INPUT_COLUMNS
        }
        mapped_cols = null_defaults | {
            target: F.col(source) for target, source in self.columns.items()
        }
        events = source_df.select(
            *(column.alias(name) for name, column in mapped_cols.items())
        )
        type_map = F.create_map(
            *(F.lit(name) for pair in self.types.items() for name in pair)
        )
        return events.withColumn("event_type", type_map[F.col("event_type")])
