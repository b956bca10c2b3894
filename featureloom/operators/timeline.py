"""Running aggregates over each key's timeline, as an alternative to range joins.

A range join pairs every probe with every row in its range, which is quadratic for a hot key. Instead,
*changes* (updates to aggregate) and *probes* (point-in-time lookups) are sorted into one timeline and a
running aggregate is evaluated at each probe, which is linear. A hot key's timeline is split into slices
sorted by separate tasks, and each slice starts with a carry-in row that aggregates all preceding slices.

Times are integers, usually microseconds, in the column named by :data:`TIME_COL`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from featureloom.functions.times import to_micros
from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import (
    HIGHEST,
    LOWEST,
    SliceBoundaries,
    synthetic_row_hash,
)

TIME_COL = "_at"
SLICE_COL = "_slice"
IS_PROBE_COL = "_is_probe"

# Maps a column name to an aggregate function that can also merge its partial results: sum, min or max.
Aggregates = Mapping[str, Callable[[str], Column]]


def aggregate_by(
    df: DataFrame, group_cols: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Group by ``group_cols`` and apply ``aggregates``, preserving the column names."""
    return df.groupBy(*group_cols).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )


def _running_aggregates(
    aggregates: Aggregates, window: WindowSpec
) -> dict[str, Column]:
    return {name: agg_func(name).over(window) for name, agg_func in aggregates.items()}


def _time_or_lowest() -> Column:
    return F.coalesce(TIME_COL, F.lit(LOWEST))


def compute_timeline_slices(keys: Sequence[str], *dfs: DataFrame) -> SliceBoundaries:
    """Compute balanced slice boundaries for the probes and changes in ``dfs``.

    Boundaries are ordered by time and then by a hash, so even probes with the same timestamp can be split.
    """
    return SliceBoundaries.measure(
        union_by_name(*(df.select(*keys, TIME_COL) for df in dfs)),
        keys,
        [_time_or_lowest(), synthetic_row_hash()],
    )


def assign_probes_to_slices(probes: DataFrame, slices: SliceBoundaries) -> DataFrame:
    """Add the slice id and the probe flag to each row of ``probes``."""
    sliced_probes = slices.assign(
        probes, SLICE_COL, _time_or_lowest(), F.xxhash64(*probes.columns)
    )
    return sliced_probes.withColumn(IS_PROBE_COL, F.lit(True))


def preaggregate_hot_timestamps(
    df: DataFrame,
    time_cols: Sequence[str],
    aggregates: Aggregates,
    slices: SliceBoundaries,
) -> DataFrame:
    """Pre-aggregate the rows of any timestamp that would fill a whole slice, since no boundary can split them."""
    hot_timestamps = sorted(
        {
            current[1]
            for previous, current in pairwise(slices.cuts)
            if previous[:2] == current[:2]
        }
    )
    if not hot_timestamps:
        return df
    has_hot_timestamp = reduce(
        or_, (F.col(time_col).isin(hot_timestamps) for time_col in time_cols)
    )
    group_cols = [name for name in df.columns if name not in aggregates]
    return union_by_name(
        df.filter(~has_hot_timestamp),
        aggregate_by(df.filter(has_hot_timestamp), group_cols, aggregates),
    )


def _compute_slice_carry_in(
    sliced_changes: DataFrame, aggregates: Aggregates, slices: SliceBoundaries
) -> DataFrame:
    """Return one carry-in row per slice of a hot key, aggregating the changes in all preceding slices."""
    cumulative_window = Window.partitionBy(*slices.keys).orderBy(SLICE_COL)
    slice_totals = aggregate_by(
        sliced_changes.filter(slices.is_hot), [*slices.keys, SLICE_COL], aggregates
    )
    return (
        slices.assign(slice_totals, "_last", F.lit(HIGHEST), F.lit(HIGHEST))
        .withColumns(_running_aggregates(aggregates, cumulative_window))
        .withColumn(
            "_until", F.coalesce(F.lead(SLICE_COL).over(cumulative_window), "_last")
        )
        .filter(F.col("_until") > F.col(SLICE_COL))
        .withColumn(SLICE_COL, F.explode(F.sequence(F.col(SLICE_COL) + 1, "_until")))
        .select(*slices.keys, SLICE_COL, F.lit(LOWEST).alias(TIME_COL), *aggregates)
    )


def add_cumulative_aggregates(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    aggregates: Aggregates,
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Add to each probe the ``aggregates`` of its key's changes at or before its time.

    Every change must have a non-null key and time. The aggregates are null when no change matches,
    including for probes with a null key or time. To avoid a sampling pass over the inputs, pass
    ``slices`` computed from a cheaper DataFrame with the same distribution.
    """
    changes = changes.select(*keys, TIME_COL, *aggregates)
    slices = slices or compute_timeline_slices(keys, probes, changes)
    # Assign each change to the first slice that can contain probes with the same timestamp.
    sliced_changes = slices.assign(
        preaggregate_hot_timestamps(changes, [TIME_COL], aggregates, slices),
        SLICE_COL,
        F.col(TIME_COL),
        F.lit(LOWEST),
    )
    if slices.cuts:
        sliced_changes = union_by_name(
            sliced_changes, _compute_slice_carry_in(sliced_changes, aggregates, slices)
        )
    return (
        union_by_name(assign_probes_to_slices(probes, slices), sliced_changes)
        .withColumns(
            _running_aggregates(
                aggregates, Window.partitionBy(*keys, SLICE_COL).orderBy(TIME_COL)
            )
        )
        .filter(IS_PROBE_COL)
        .select(*probes.columns, *aggregates)
    )


def spans_to_deltas(
    spans: DataFrame,
    passthrough_cols: Sequence[str],
    start: Column,
    end: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Convert spans to deltas whose running sums include ``amounts`` from ``start`` to ``end`` inclusive."""
    is_start = F.col("_opens")
    return spans.withColumn("_opens", F.explode(F.lit([True, False]))).select(
        *passthrough_cols,
        F.when(is_start, start).otherwise(end + 1).alias(TIME_COL),
        *(
            F.when(is_start, amount).otherwise(-amount).alias(name)
            for name, amount in amounts.items()
        ),
    )


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    version_order_cols: Sequence[str],
) -> DataFrame:
    """Join each probe to the latest version of its key at or before ``probe_time_col``.

    ``version_order_cols`` lists the version's timestamp column, followed by any tie-breaker columns.
    Probes without a matching version are kept, with nulls in the version columns.
    """
    payload_cols = [
        name for name in versions.columns if name not in (*keys, *version_order_cols)
    ]
    changes = versions.dropna(subset=[*keys, version_order_cols[0]]).select(
        *keys,
        to_micros(F.col(version_order_cols[0])).alias(TIME_COL),
        F.struct(*version_order_cols, *payload_cols).alias("_version"),
    )
    probes_with_time = probes.withColumn(TIME_COL, to_micros(F.col(probe_time_col)))
    joined = add_cumulative_aggregates(
        probes_with_time, changes, keys, {"_version": F.max}
    )
    return joined.select(*probes.columns, "_version.*")


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Aggregates,
    slices: SliceBoundaries | None = None,
) -> DataFrame:
    """Replace each column in ``aggregates`` with its aggregate over the key's preceding rows.

    ``order_by`` must be unique within each key. Taking the maximum of a struct that starts with the
    ordering columns returns the previous row, so this can serve as a skew-tolerant ``lag``.
    """
    slices = slices or SliceBoundaries.measure(df, keys, order_by)
    sliced = slices.assign(df, SLICE_COL, *order_by).withColumn(
        "_order", F.struct(*order_by)
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    if slices.cuts:
        slice_totals = aggregate_by(
            sliced.filter(slices.is_hot), [*keys, SLICE_COL], aggregates
        )
        carry_in = slice_totals.withColumns(
            _running_aggregates(
                aggregates, preceding_frame.partitionBy(*keys).orderBy(SLICE_COL)
            )
        )
        sliced = union_by_name(sliced, carry_in)
    slice_window = preceding_frame.partitionBy(*keys, SLICE_COL).orderBy(
        F.asc_nulls_first("_order")
    )
    aggregated = sliced.withColumns(_running_aggregates(aggregates, slice_window))
    return aggregated.filter("_order IS NOT NULL").select(*df.columns)
