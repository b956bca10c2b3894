"""Stateful streaming aggregations that upsert their updated rows after each micro-batch.

No watermark is set, because late rows must still update their group. State therefore grows with
the number of groups and is kept in the RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.plans.features import (
    filter_attributable,
    count_event_type,
    purchase_value,
)
from featureloom.plans.serving import to_online_entries
from featureloom.schemas import CLICK, PAGE_VIEW, PURCHASE
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.files import Location
from featureloom.sources.stores import OnlineStore
from featureloom.sources.table import TableSpec, Table
from featureloom.streaming.runner import StreamRun


def _upsert_updates(updates: DataFrame, table: Table, run: StreamRun) -> None:
    # Do not skip replayed batches: Spark rebuilds its state only if the rows are consumed, and
    # upserting the same values again is idempotent.
    run.for_each_batch(
        updates, lambda batch_df, _: table.upsert(batch_df), mode="update"
    )


def _maintain_aggregate_table(
    updates: DataFrame, key_columns: Sequence[str], target: Location, run: StreamRun
) -> DataFrame:
    table = Table(target, TableSpec(schemas.build_schema(updates.schema), key_columns))
    _upsert_updates(updates, table, run)
    return table.current()


def maintain_daily_totals(
    events: DataFrame, target: Location, run: StreamRun
) -> DataFrame:
    """Maintain totals per entity and event date at ``target``, and return the table's current rows.

    An event counts as late if its ingestion date is after its event date.
    """
    event_date = F.col("event_ts").cast("date")
    grouped = filter_attributable(events).groupBy(
        "entity_id", event_date.alias("event_date")
    )
    totals = grouped.agg(
        F.count("*").alias("events"),
        F.count_if(F.col("ingested_at").cast("date") > event_date).alias("late_events"),
        count_event_type(CLICK).alias("clicks"),
        purchase_value().alias("purchase_value"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return _maintain_aggregate_table(totals, ["entity_id", "event_date"], target, run)


def maintain_category_windows(
    events: DataFrame, target: Location, run: StreamRun
) -> DataFrame:
    """Maintain per-category activity totals over one-hour windows that slide every 15 minutes."""
    categorised_events = events.filter("category IS NOT NULL AND event_ts IS NOT NULL")
    totals = categorised_events.groupBy(
        "category", F.window("event_ts", "1 hour", "15 minutes")
    ).agg(
        F.count("*").alias("events"),
        count_event_type(PAGE_VIEW).alias("page_views"),
        count_event_type(CLICK).alias("clicks"),
        count_event_type(PURCHASE).alias("purchases"),
        purchase_value().alias("purchase_value"),
    )
    flattened_df = totals.selectExpr(
        "category", "window.start AS window_start", "* EXCEPT (category, window)"
    )
    return _maintain_aggregate_table(
        flattened_df, ["category", "window_start"], target, run
    )


def publish_online(
    offline_writes: DataFrame,
    online_store: OnlineStore,
    run: StreamRun,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Update ``online_store`` from a stream of ``offline_writes``.

    Keeps the snapshot with the highest ``write_seq`` for each entity, regardless of arrival order.
    """
    latest_snapshot = F.max_by(F.struct(*schemas.SNAPSHOT_FIELDS), "write_seq").alias(
        "last"
    )
    snapshots = (
        offline_writes.groupBy("entity_id")
        .agg(latest_snapshot)
        .select("entity_id", "last.*")
    )
    _upsert_updates(to_online_entries(snapshots, settings), online_store, run)
