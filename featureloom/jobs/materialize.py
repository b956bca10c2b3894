"""Materialize features to the offline history and the online store, and backfill, compact and repair them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.times import instant
from featureloom.operators.rows import create_literal_df, newest, union_by_name
from featureloom.plans import audit, backfill, reconciliation, serving
from featureloom.plans.features import entity_features
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged
from featureloom.sources.stores import (
    EVENT_PARTITIONING,
    EventStore,
    OfflineStore,
    OnlineStore,
)
from featureloom.sources.table import BatchId, TableSpec, Table


def _get_last_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("entity_id").agg(F.max("event_ts").alias("event_ts"))


def _build_snapshots_at(
    as_of_ts: datetime | None, last: DataFrame, store: EventStore
) -> DataFrame:
    """Build snapshots from each entity's ``last`` activity, reading only the partitions in the feature window."""
    recent_events = store.current().filter(
        F.col(EVENT_PARTITIONING.column) >= instant(as_of_ts).cast("date") - 1
    )
    return entity_features(recent_events, as_of_ts, activity=last)


def build_initial_snapshots(store: EventStore, staging_dir: Location) -> DataFrame:
    """Build snapshots of ``store``, scanning older partitions once. ``staging_dir`` must outlive the result."""
    last_activity = staged(_get_last_activity(store.current()), staging_dir)
    return _build_snapshots_at(newest(last_activity, "event_ts"), last_activity, store)


def build_incremental_snapshots(
    previous: DataFrame, new_events: DataFrame, store: EventStore, staging_dir: Location
) -> DataFrame:
    """Update the ``previous`` snapshots for the ``new_events`` that have since been written to ``store``.

    Reads only the partitions affected by appends (once) and those in the feature window. Older partitions are
    scanned only if a correction retracted an entity's last activity. ``staging_dir`` must outlive the result.
    """
    if new_events.isEmpty():
        return previous
    affected, unaffected, unaffected_dates = store.contest()
    previous_ts = F.max("last_active_ts")
    current_ts = F.max("event_ts")
    # Previous activity in an affected partition counts only if it is still present there.
    is_affected = previous_ts.isNotNull() & ~previous_ts.cast("date").cast(
        "string"
    ).isin(unaffected_dates)
    needs_rescan = F.coalesce(
        is_affected & (current_ts.isNull() | (current_ts < previous_ts)), F.lit(False)
    )
    confirmed_ts = F.greatest(F.when(~is_affected, previous_ts), current_ts)
    combined = union_by_name(
        affected.select("entity_id", "event_ts"),
        previous.select("entity_id", "last_active_ts"),
    )
    last_activity = staged(
        combined.groupBy("entity_id").agg(
            confirmed_ts.alias("event_ts"), needs_rescan.alias("is_doubtful")
        ),
        staging_dir,
    )

    rescan_ids = last_activity.filter("is_doubtful").select("entity_id")
    if not rescan_ids.isEmpty():
        last_activity = union_by_name(
            last_activity,
            staged(
                _get_last_activity(unaffected).join(rescan_ids, "entity_id", "semi"),
                staging_dir,
            ),
        )
    # Events without an entity also advance the as-of timestamp, so it may be later than the last activity.
    start_date = instant(newest(last_activity, "event_ts") or datetime.min).cast("date")
    as_of_ts = newest(
        union_by_name(
            last_activity,
            unaffected.filter(F.col(EVENT_PARTITIONING.column) >= start_date),
        ),
        "event_ts",
    )
    return _build_snapshots_at(as_of_ts, last_activity, store)


def store_snapshots(
    snapshots: DataFrame,
    history: OfflineStore,
    online: OnlineStore | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batch: BatchId | None = None,
) -> DataFrame:
    """Append ``snapshots`` to ``history``, upsert them into ``online`` if given, and return the stored rows.

    The two writes cannot be atomic. The history is written first and its rows are then published, so the
    online store never serves a value missing from the history, and a retry completes an interrupted run.
    """
    stored = (
        history.last_write()
        if history.has_taken(batch)
        else history.record(snapshots, batch)
    )
    if online:
        online.upsert(serving.to_online_entries(stored, settings), batch)
    return stored


def materialize(
    events: DataFrame,
    history: OfflineStore,
    online: OnlineStore | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> int:
    """Store the current snapshots and return their count. Compacts afterwards so that reruns add no rows."""
    snapshot_count = store_snapshots(
        entity_features(events), history, online, settings
    ).count()
    history.compact()
    return snapshot_count


def compact_history(history: OfflineStore) -> DataFrame:
    """Compact ``history`` and return its snapshots, with each one's pre-compaction row count in ``copies``."""
    copy_counts = (
        history.stored()
        .groupBy(*schemas.SNAPSHOT_KEY)
        .agg(F.count("*").alias("copies"))
    )
    history.compact()
    with_counts = history.stored().join(copy_counts, list(schemas.SNAPSHOT_KEY))
    return with_counts.select(*schemas.SNAPSHOT_SCHEMA.names, "copies")


def backfill_history(
    events: DataFrame, history: OfflineStore, step: timedelta, *, idle: bool
) -> DataFrame:
    """Backfill snapshots at intervals of ``step``, overwriting the affected date partitions.

    Backfilled values are never published to the online store.
    """
    return history.replace_dates(
        backfill.compute_grid_snapshots(events, step, idle=idle)
    )


class RunLog(Table):
    """Log of completed daily runs and their as-of timestamps."""

    def __init__(self, location: Location) -> None:
        super().__init__(location, TableSpec(backfill.RUN_SCHEMA, ["run_date"]))

    def label(self, snapshots: DataFrame) -> DataFrame:
        """Return the ``snapshots`` written by a logged run, with that run's ``run_date``."""
        runs = (
            self.current().groupBy("as_of_ts").agg(F.max("run_date").alias("run_date"))
        )
        # Safe to broadcast: the log has at most one row per calendar day.
        with_run_date = snapshots.join(F.broadcast(runs), "as_of_ts")
        return with_run_date.select(*schemas.SNAPSHOT_SCHEMA.names, "run_date")


def run_schedule(
    events: DataFrame, history: OfflineStore, run_log: RunLog, before: date = date.max
) -> list[backfill.Run]:
    """Execute the daily runs earlier than ``before`` that are not in ``run_log`` and return them, oldest first.

    All pending runs share one pass over the events. Runs are logged after their snapshots are
    written, so a failure in between causes a rerun, and compaction removes the duplicates.
    """
    completed_dates = {
        run_date for (run_date,) in run_log.current().select("run_date").collect()
    }
    pending_runs = [
        run
        for run in backfill.plan_daily_runs(events)
        if run.run_date < before and run.run_date not in completed_dates
    ]
    if pending_runs:
        history.record(backfill.compute_run_snapshots(events, pending_runs))
        run_log.upsert(
            create_literal_df(events.sparkSession, pending_runs, backfill.RUN_SCHEMA)
        )
    return pending_runs


def repair_late_snapshots(events: DataFrame, history: OfflineStore) -> DataFrame:
    """Recompute, replace and return the snapshots that missed late-arriving events."""
    outdated = staged(audit.find_snapshots_with_late_events(history.stored(), events))
    repaired = staged(audit.recompute_snapshots(outdated, events))
    history.correct(repaired.select(*schemas.SNAPSHOT_SCHEMA.names))
    return repaired


def repair_online(
    history: DataFrame, online: OnlineStore, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rewrite missing, corrupt, stale or drifted online entries and return each repaired key with its reason."""
    repairs = staged(
        reconciliation.find_online_repairs(history, online.current(), settings)
    )
    online.upsert(serving.to_online_entries(repairs, settings))
    return repairs.select(
        "store_key", "entity_id", "reason", "as_of_ts", "old_as_of_ts"
    )
