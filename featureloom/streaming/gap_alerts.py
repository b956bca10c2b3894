"""Alerts for long-lived consistency gaps between the topic, the offline history and the online store.

The stores always differ briefly while updates are in flight, so alerts depend on how long a gap
stays open rather than on its existence. The gap types are:

* ``unserved_events``: the topic has an event for the entity that is newer than its online snapshot.
* ``missing``, ``corrupt`` and ``mismatch``: the online value is not the latest offline snapshot.

Durations use broker time. An update is due at the first publish interval boundary at or after a gap
opens, so a gap that is never observed open is treated as lasting until that boundary. A gap observed
open has lasted until that check. Micro-batch duration therefore never penalises an on-time updater.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from featureloom import schemas
from featureloom.functions.times import (
    ceil_to,
    from_micros,
    instant,
    seconds_between,
    to_micros,
)
from featureloom.operators.rows import get_latest_per_key, union_by_name
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.plans import messages, reconciliation, serving
from featureloom.plans.quality import lag_status
from featureloom.schemas import COUNT, NUMBER, TEXT, TIME
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged, temporary_dir
from featureloom.sources.stores import Stores
from featureloom.sources.table import BatchId, TableSpec, Table
from featureloom.streaming.consumer import for_each_decoded_batch
from featureloom.streaming.runner import BatchHandler, StreamRun

UNSERVED_EVENTS_GAP = "unserved_events"

_GAP_SCHEMA = schemas.build_schema(
    entity_id=TEXT, gap=TEXT, due_at=TIME, opened_at=TIME, open_until=TIME
)
_GAP_SEVERITY_SCHEMA = schemas.build_schema(
    _GAP_SCHEMA, open_seconds=NUMBER, severity=TEXT, resolved=BooleanType()
)
_EVENT_ARRIVAL_SCHEMA = schemas.build_schema(
    event_id=TEXT,
    entity_id=TEXT,
    event_ts=TIME,
    broker_ts=TIME,
    partition_id=COUNT,
    message_offset=COUNT,
)


class _GapMonitor:
    """Runs one full comparison of the stores, then incrementally checks updated keys, new events and open gaps."""

    def __init__(
        self,
        stores: Stores,
        target: Location,
        settings: Settings,
        updater: BatchHandler | None,
    ) -> None:
        self.gaps = Table(
            target / "gaps",
            TableSpec(
                _GAP_SEVERITY_SCHEMA, ["entity_id", "gap", "due_at"], ["open_seconds"]
            ),
        )
        self._unserved = Table(target / "unserved", TableSpec(_EVENT_ARRIVAL_SCHEMA))
        self._latest = Table(
            target / "latest",
            TableSpec(
                schemas.STORED_SNAPSHOT_SCHEMA,
                ["entity_id"],
                schemas.SNAPSHOT_RECENCY_ORDER,
            ),
        )
        self._stores = stores
        self._settings = settings
        self._updater = updater
        self._interval = timedelta(seconds=settings.publish_interval_seconds)

    def check(self, decoded_df: DataFrame, batch_id: BatchId) -> None:
        """Run the updater, if any, on a micro-batch, then open, update and resolve gaps."""
        batch_start_ts, check_ts = map(
            instant, decoded_df.agg(F.min("broker_ts"), F.max("broker_ts")).collect()[0]
        )
        open_gaps_df = (
            self.gaps.current().filter("NOT resolved").select(*_GAP_SCHEMA.names)
        )
        if not self.gaps.exists():
            # Although evaluated lazily, this reads the stores as they were before the updater ran.
            open_gaps_df = union_by_name(
                open_gaps_df,
                self._disagreements(
                    self._pairs(self._stores.history.stored()), batch_start_ts
                ),
            )
        if self._updater:
            self._updater(decoded_df, batch_id)

        store_versions = {
            "history": self._stores.history.version(),
            "online": self._stores.online.version(),
        }
        arrivals_df = union_by_name(
            self._unserved.stored(),
            messages.select_valid_events(decoded_df).select(
                *_EVENT_ARRIVAL_SCHEMA.names
            ),
        )
        with temporary_dir(self.gaps.location.spark, "gaps") as staging_dir:
            open_gaps_df = staged(
                open_gaps_df.withColumn("is_recorded", F.lit(True)), staging_dir
            )
            entities_df = staged(
                union_by_name(arrivals_df, open_gaps_df, self._written(batch_id))
                .select("entity_id")
                .distinct(),
                staging_dir,
            )
            comparison_df = staged(
                self._pairs(self._latest.stored(), entities_df), staging_dir
            )
            flagged_df = staged(
                _flag_unserved_arrivals(arrivals_df, comparison_df), staging_dir
            )
            detected_gaps_df = union_by_name(
                self._opening(
                    flagged_df.withColumn("gap", F.lit(UNSERVED_EVENTS_GAP)),
                    F.col("broker_ts"),
                ),
                self._disagreements(comparison_df, check_ts).withColumn(
                    "is_open", F.lit(True)
                ),
            )
            self.gaps.upsert(
                self._graded(union_by_name(open_gaps_df, detected_gaps_df), check_ts),
                batch_id,
            )
            self._unserved.overwrite(
                flagged_df.filter("is_open"), batch_id, store_versions
            )

    def _written(self, batch_id: BatchId) -> DataFrame:
        """Update the latest snapshots and return the entities written to either store since the last check."""
        last_versions = self._unserved.notes()
        new_history_df = self._stores.history.stored(last_versions.get("history"))
        snapshots_df = self._latest.append(
            get_latest_per_key(
                new_history_df, ["entity_id"], schemas.SNAPSHOT_RECENCY_ORDER
            ),
            batch_id,
        )
        return union_by_name(
            snapshots_df,
            serving.filter_entries_by_prefix(
                self._stores.online.stored(last_versions.get("online")), self._settings
            ),
        )

    def _pairs(
        self, snapshots_df: DataFrame, entities_df: DataFrame | None = None
    ) -> DataFrame:
        online_df = self._stores.online.current()
        if entities_df is not None:
            snapshots_df = snapshots_df.join(entities_df, "entity_id", "semi")
            online_df = online_df.join(
                entities_df.select(serving.store_key(self._settings)),
                "store_key",
                "semi",
            )
        comparison_df = reconciliation.compare_stores(
            serving.get_latest_offline(snapshots_df), online_df, self._settings
        )
        return comparison_df.selectExpr(
            "entity_id", "outcome", "online.as_of_ts AS served_as_of"
        )

    def _disagreements(self, comparison_df: DataFrame, opened_at: Column) -> DataFrame:
        return self._opening(
            comparison_df.filter("outcome != 'match'").selectExpr(
                "entity_id", "outcome AS gap"
            ),
            opened_at,
        )

    def _opening(self, gaps_df: DataFrame, opened_at: Column) -> DataFrame:
        return gaps_df.withColumns(
            {
                "opened_at": opened_at,
                "due_at": from_micros(ceil_to(to_micros(opened_at), self._interval)),
            }
        )

    def _graded(self, gaps_df: DataFrame, check_ts: Column) -> DataFrame:
        """Merge recorded and newly detected gaps into one row per gap and assign a severity.

        Only gaps that are open, were already recorded or exceeded a lag threshold are returned. An ongoing
        store discrepancy remains a single gap. Unserved events form a separate gap per publish interval;
        otherwise a busy entity would never appear to catch up.
        """
        interval_key = F.when(
            F.col("gap") == UNSERVED_EVENTS_GAP, F.col("due_at")
        ).alias("occasion")
        merged_df = (
            gaps_df.filter("opened_at IS NOT NULL")
            .groupBy("entity_id", "gap", interval_key)
            .agg(
                F.min("due_at").alias("due_at"),
                F.min("opened_at").alias("opened_at"),
                F.greatest(
                    F.min("due_at"),
                    F.max("open_until"),
                    F.max(F.when(F.col("is_open"), check_ts)),
                ).alias("open_until"),
                (F.count_if("is_open") == 0).alias("resolved"),
                F.max("is_recorded").alias("is_recorded"),
            )
        )
        with_duration_df = merged_df.withColumn(
            "open_seconds", seconds_between(F.col("opened_at"), F.col("open_until"))
        )
        with_severity_df = with_duration_df.withColumn(
            "severity", lag_status(F.col("open_seconds"), self._settings)
        )
        return with_severity_df.filter(
            "is_recorded OR NOT resolved OR severity != 'ok'"
        )


def _flag_unserved_arrivals(
    arrivals_df: DataFrame, comparison_df: DataFrame
) -> DataFrame:
    """Add ``is_open`` to each arrival, true if the latest version of its event has not been served yet."""
    hot_keys = HotKeys.measure(arrivals_df, ["entity_id"])
    joined_df = salted_lookup_join(
        messages.deduplicate_by_arrival(arrivals_df),
        comparison_df,
        ["entity_id"],
        hot=hot_keys,
    )
    event_status_df = joined_df.selectExpr(
        "event_id", "(served_as_of >= event_ts) IS NOT TRUE AS is_open"
    )
    return salted_lookup_join(arrivals_df, event_status_df, ["event_id"])


def monitor_gaps(
    records_df: DataFrame,
    stores: Stores,
    target: Location,
    run: StreamRun,
    settings: Settings = DEFAULT_SETTINGS,
    updater: BatchHandler | None = None,
) -> DataFrame:
    """Check ``stores`` at startup and after each micro-batch, and return the detected gaps.

    Gaps that exceeded a lag threshold have ``alert`` set. The monitor only reads the stores, so it can run
    alongside the job that updates them. Pass that job's batch handler as ``updater`` to run both in one stream.
    """
    monitor = _GapMonitor(stores, target, settings, updater)
    for_each_decoded_batch(records_df, run, monitor.check)
    return (
        monitor.gaps.current()
        .withColumn("alert", F.col("severity") != "ok")
        .drop("due_at")
    )
