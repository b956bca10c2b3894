"""Backfill snapshots for many past anchors at once, each using only the events up to its anchor."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from featureloom import schemas
from featureloom.functions.times import (
    DAY,
    MICROSECOND,
    ceil_to,
    floor_to,
    from_micros,
    to_micros,
)
from featureloom.operators.rows import create_literal_df
from featureloom.operators.skew import SliceBoundaries
from featureloom.operators.timeline import TIME_COL
from featureloom.plans.features import (
    MAX_ANCHORS_PER_DAY,
    resolve_anchor,
    to_snapshots,
    filter_attributable,
    join_to_anchor_windows,
    compute_window_features,
)
from featureloom.plans.point_in_time import (
    DAY_MICROS,
    HOUR_MICROS,
    compute_timeline_features,
    with_timeline_time,
)

RUN_SCHEMA = schemas.build_schema(run_date=DateType(), as_of_ts=schemas.TIME)

_SNAPSHOT_KEYS = ["entity_id", "as_of_ts"]


def _explode_anchors(
    df: DataFrame, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Explode each row into one per ``as_of_ts`` from ``start`` up to ``end`` inclusive, both in microseconds."""
    anchors = F.when(start <= end, F.sequence(start, end, F.lit(step // MICROSECOND)))
    exploded = df.withColumn("as_of_ts", F.explode(anchors))
    return exploded.withColumn("as_of_ts", from_micros(F.col("as_of_ts")))


def _build_validity_ranges(
    changes: DataFrame, end: Column, step: timedelta
) -> DataFrame:
    """Return the first anchor at or after each change, with ``last_active_ts`` and its validity end, ``until``."""
    by_anchor = changes.groupBy(
        "entity_id", ceil_to(F.col(TIME_COL), step).alias(TIME_COL)
    )
    anchors = by_anchor.agg(F.max("event_ts").alias("newest"))
    # Each entity has at most one row per anchor here, regardless of its event count.
    entity_window = Window.partitionBy("entity_id").orderBy(TIME_COL)
    valid_until = F.least(F.lead(TIME_COL).over(entity_window) - 1, end).alias("until")
    return anchors.select(
        "entity_id",
        TIME_COL,
        F.max("newest").over(entity_window).alias("last_active_ts"),
        valid_until,
    )


def _forward_fill(validity_ranges: DataFrame, step: timedelta, idle: bool) -> DataFrame:
    """Forward-fill each row to every anchor in its validity range."""
    valid_until = (
        F.col("until")
        if idle
        else F.least("until", to_micros(F.col("last_active_ts")) + DAY_MICROS)
    )
    return _explode_anchors(validity_ranges, F.col(TIME_COL), valid_until, step)


def _compute_coarse_grid(
    known: DataFrame, end: Column, step: timedelta, idle: bool
) -> DataFrame:
    """Explode each event into the few windows that contain it, then aggregate."""
    event_time = F.col(TIME_COL)
    window_events = _explode_anchors(
        known, ceil_to(event_time, step), F.least(event_time + DAY_MICROS, end), step
    )
    return _forward_fill(_build_validity_ranges(known, end, step), step, idle).join(
        compute_window_features(window_events), _SNAPSHOT_KEYS, "left"
    )


def _compute_fine_grid(
    known: DataFrame, end: Column, step: timedelta, idle: bool
) -> DataFrame:
    """Compute features only at anchors where an event enters or leaves a window, then forward-fill.

    No window boundary falls inside a time bucket, so events within one are moved to its midpoint and merged.
    This bounds each entity's timeline length by the number of buckets, so no slicing is needed.
    """
    event_time = F.col(TIME_COL)
    bucket_size = math.gcd(step // MICROSECOND, HOUR_MICROS) * MICROSECOND
    bucketed = known.withColumn(
        TIME_COL,
        F.shiftright(
            floor_to(event_time, bucket_size) + ceil_to(event_time, bucket_size), 1
        ),
    )
    change_times = F.explode(
        F.array(event_time, event_time + HOUR_MICROS + 1, event_time + DAY_MICROS + 1)
    )
    validity_ranges = _build_validity_ranges(
        bucketed.withColumn(TIME_COL, change_times), end, step
    )
    slices = SliceBoundaries.uncut(known, ["entity_id"], known.count())
    return _forward_fill(
        compute_timeline_features(validity_ranges, bucketed, slices, merge=True),
        step,
        idle,
    )


def compute_grid_snapshots(
    events: DataFrame, step: timedelta, *, idle: bool
) -> DataFrame:
    """Compute snapshots at every multiple of ``step`` between the earliest and the latest event.

    If ``idle`` is true, an entity gets a snapshot at every anchor from its first event onward.
    Otherwise it gets one only while it has an event in the 24-hour window.
    """
    compute_grid = (
        _compute_coarse_grid
        if DAY / step <= MAX_ANCHORS_PER_DAY
        else _compute_fine_grid
    )
    known = with_timeline_time(filter_attributable(events), "event_ts")
    return to_snapshots(
        compute_grid(known, to_micros(resolve_anchor(events)), step, idle)
    )


class Run(NamedTuple):
    """A daily run over the events ingested up to ``run_date``, anchored at their latest event time."""

    run_date: date
    as_of_ts: datetime | None


def plan_daily_runs(events: DataFrame) -> list[Run]:
    """Return one run per ingestion date, in chronological order."""
    by_date = events.groupBy(F.col("ingested_at").cast("date")).agg(F.max("event_ts"))
    runs: list[Run] = []
    max_event_ts = None
    for run_date, daily_max_ts in sorted(by_date.collect()):
        max_event_ts = max(filter(None, [max_event_ts, daily_max_ts]), default=None)
        runs.append(Run(run_date, max_event_ts))
    return runs


def _get_last_active_by_run(known: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """For each run, return the entities ingested so far and the latest event time of each."""
    entity_window = Window.partitionBy("entity_id").orderBy("ingest_date")
    date_ranges = (
        known.groupBy("entity_id", "ingest_date")
        .agg(F.max("event_ts").alias("last_active_ts"))
        .withColumn("last_active_ts", F.max("last_active_ts").over(entity_window))
        .withColumn("first", F.greatest("ingest_date", F.lit(runs[0].run_date)))
        .withColumn(
            "last",
            F.coalesce(
                F.lead("ingest_date").over(entity_window) - 1, F.lit(runs[-1].run_date)
            ),
        )
    )
    run_dates = F.explode(F.sequence("first", "last")).alias("run_date")
    return date_ranges.filter("first <= last").select(
        "entity_id", "last_active_ts", run_dates
    )


def compute_run_snapshots(events: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Compute the snapshots that the daily ``runs`` would have written, in one pass over the events.

    When runs share an anchor, only the last is computed, since it would overwrite the others.
    """
    spark = events.sparkSession
    effective_runs = list({run.as_of_ts: run for run in runs if run.as_of_ts}.values())
    if not effective_runs:
        return create_literal_df(spark, [], schemas.SNAPSHOT_SCHEMA)
    known = (
        filter_attributable(events)
        .withColumn("ingest_date", F.col("ingested_at").cast("date"))
        .filter(F.col("ingest_date") <= effective_runs[-1].run_date)
    )
    schedule = create_literal_df(spark, effective_runs, RUN_SCHEMA)
    window_events = join_to_anchor_windows(known, schedule).filter(
        "ingest_date <= run_date"
    )
    # Safe to broadcast: the schedule has at most one row per calendar day.
    entities = _get_last_active_by_run(known, effective_runs).join(
        F.broadcast(schedule), "run_date"
    )
    return to_snapshots(
        entities.join(compute_window_features(window_events), _SNAPSHOT_KEYS, "left")
    )
