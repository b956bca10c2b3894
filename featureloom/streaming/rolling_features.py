"""Rolling features anchored at each entity's latest event.

Unlike snapshots with one shared anchor, these change only for the entities in a micro-batch. The
state is a table of the events still inside their entity's window. Keyed state would put a hot
entity's full day of events in one task, whereas a table distributes them across many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom import schemas
from featureloom.functions.times import DAY, interval
from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.plans.features import (
    INPUT_COLUMNS,
    filter_attributable,
    in_window,
    compute_window_features,
)
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged, temporary_dir
from featureloom.sources.table import BatchId, HashPartitioning, TableSpec, Table
from featureloom.streaming.runner import StreamRun

ENTITY_PARTITIONING = HashPartitioning("entity_bucket", "entity_id", 64)
ROLLING_FEATURES_SCHEMA = schemas.build_schema(
    schemas.build_schema(
        entity_id=schemas.TEXT, as_of_ts=schemas.TIME, events_24h=schemas.COUNT
    ),
    StructType([schemas.SNAPSHOT_SCHEMA[name] for name in schemas.FEATURE_COLUMNS]),
)
MIN_EVICTION_ROWS = 1_000_000


def _compute_anchors(
    events_df: DataFrame, first_anchor: Column, *extra_aggs: Column
) -> DataFrame:
    """Return each entity's event count along with the ``first_anchor`` and ``extra_aggs`` aggregates."""
    by_entity = events_df.groupBy("entity_id")
    return by_entity.agg(
        F.count("event_ts").alias("events"),
        first_anchor.alias("first_anchor"),
        *extra_aggs,
    )


def _filter_to_windows(
    events_df: DataFrame, anchors_df: DataFrame, staging_dir: Location
) -> DataFrame:
    """Keep events no earlier than a day before their entity's first anchor, adding the extra ``anchors_df`` columns."""
    anchors_df = staged(anchors_df, staging_dir)
    hot_keys = HotKeys.from_counts(anchors_df, ["entity_id"], "events")
    joined_df = salted_lookup_join(
        events_df, anchors_df.drop("events"), ["entity_id"], "inner", hot_keys
    )
    return joined_df.filter(
        F.col("event_ts") >= F.col("first_anchor") - interval(DAY)
    ).drop("first_anchor")


class RollingState(Table):
    """A state table of events that may still be inside their entity's window, hash-partitioned by entity."""

    def __init__(
        self,
        location: Location,
        *extra_columns: str,
        min_eviction_rows: int = MIN_EVICTION_ROWS,
    ) -> None:
        schema = StructType(
            [
                schemas.INGESTED_EVENT_SCHEMA[name]
                for name in (*INPUT_COLUMNS, *extra_columns)
            ]
        )
        super().__init__(
            location,
            TableSpec(schema, parts=ENTITY_PARTITIONING, cluster=["entity_id"]),
        )
        self._min_eviction_rows = min_eviction_rows

    def add(
        self, events_df: DataFrame, batch_id: BatchId, event_count: int | None = None
    ) -> None:
        """Append events, first evicting expired ones if the state has doubled since the last eviction.

        Anchors only move forward, so expired events are never needed again. The amortised eviction cost is
        proportional to the batch size. Pass ``event_count``, if known, to avoid an extra pass over ``events_df``.
        """
        if self.has_taken(batch_id):
            return
        retained_count, appended_count = (
            self.notes().get(name, 0) for name in ("kept", "added")
        )
        if appended_count >= max(retained_count, self._min_eviction_rows):
            with temporary_dir(self.location.spark, "eviction") as staging_dir:
                self.overwrite(
                    _filter_to_windows(
                        self.stored(),
                        _compute_anchors(self.stored(), F.max("event_ts")),
                        staging_dir,
                    )
                )
            retained_count = self.stored().count()
            appended_count = 0
        self.append(
            events_df,
            batch_id,
            {
                "kept": retained_count,
                "added": appended_count
                + (events_df.count() if event_count is None else event_count),
            },
        )

    def of_entities(
        self,
        batch_df: DataFrame,
        staging_dir: Location,
        requests_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the in-window events of the entities in ``batch_df``, with ``as_of_ts``, staged in ``staging_dir``.

        With ``requests_df``, which requires ``ingested_at`` in the state, the result also includes every event
        that the responses may depend on, flagged ``is_asked``. Only these entities' buckets are read.
        """
        changed_entities_df = batch_df.select(
            "entity_id", F.lit(None).cast(schemas.TIME).alias("request_ts")
        )
        by_entity = (
            union_by_name(changed_entities_df, requests_df)
            if requests_df
            else changed_entities_df
        ).groupBy("entity_id")
        is_changed = F.bool_or(F.isnull("request_ts")).alias("is_changed")
        entities_df = staged(
            by_entity.agg(is_changed, F.min("request_ts").alias("request_ts")),
            staging_dir,
        )
        bucket_events_df = (
            self.stored()
            .filter(ENTITY_PARTITIONING.holding(entities_df))
            .drop(ENTITY_PARTITIONING.column)
        )

        first_anchor = latest_event_ts = F.max("event_ts")
        is_requested = F.count("request_ts") > 0
        if requests_df:
            # No response is anchored before the latest event ingested by the time of the earliest request.
            is_ingested = (
                F.col("ingested_at") <= entities_df.select(F.min("request_ts")).scalar()
            )
            request_anchor = F.coalesce(
                F.max(F.when(is_ingested, F.col("event_ts"))), F.min("event_ts")
            )
            first_anchor = F.when(is_requested, request_anchor).otherwise(
                latest_event_ts
            )
        as_of_ts = F.when(F.bool_or("is_changed"), latest_event_ts).alias("as_of_ts")
        anchors_df = _compute_anchors(
            union_by_name(bucket_events_df, entities_df),
            first_anchor,
            as_of_ts,
            is_requested.alias("is_asked"),
        )
        return staged(
            _filter_to_windows(
                bucket_events_df,
                anchors_df.join(entities_df, "entity_id", "semi"),
                staging_dir,
            ),
            staging_dir,
        )

    def features(self, events_df: DataFrame) -> DataFrame:
        """Compute :data:`ROLLING_FEATURES_SCHEMA` rows for entities whose ``as_of_ts`` was set by :meth:`of_entities`."""
        return compute_window_features(
            events_df.filter(in_window(F.col("as_of_ts"), DAY))
        ).select(*ROLLING_FEATURES_SCHEMA.names)


def maintain_rolling_features(
    events_df: DataFrame,
    target: Location,
    run: StreamRun,
    min_eviction_rows: int = MIN_EVICTION_ROWS,
) -> DataFrame:
    """Maintain rolling features under ``target`` from a deduplicated event stream, and return them."""
    state = RollingState(target / "state", min_eviction_rows=min_eviction_rows)
    features_table = Table(
        target / "features", TableSpec(ROLLING_FEATURES_SCHEMA, ["entity_id"])
    )

    def update_features(batch_df: DataFrame, batch_id: BatchId) -> None:
        state.add(batch_df, batch_id)
        with temporary_dir(target.spark, "rolling") as staging_dir:
            features_table.upsert(
                state.features(state.of_entities(batch_df, staging_dir)), batch_id
            )

    run.for_each_batch(filter_attributable(events_df), update_features)
    return features_table.current()
