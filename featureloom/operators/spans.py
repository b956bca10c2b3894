"""Sums and the weighted mode over the time spans that are open at each probe's timestamp.

Sums alone are a running aggregate, which ``timeline`` computes without a Python UDF. The mode is not:
no window function computes it, and joining each probe to each value is quadratic. Instead, each span
is replicated to the slices of its key's timeline that it overlaps, and each task aggregates its own
slices with vectorized array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import HIGHEST, LOWEST, SliceBoundaries
from featureloom.operators.timeline import (
    TIME_COL,
    IS_PROBE_COL,
    SLICE_COL,
    Aggregates,
    aggregate_by,
    preaggregate_hot_timestamps,
    assign_probes_to_slices,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _ProbeRanges(NamedTuple):
    """The half-open index range ``[low, high)`` that each span covers among ``size`` sorted probes."""

    low: np.ndarray
    high: np.ndarray
    size: int

    def sum(self, amounts: np.ndarray) -> np.ndarray:
        deltas = np.zeros(self.size + 1, np.int64)
        np.add.at(deltas, self.low, amounts)
        np.subtract.at(deltas, self.high, amounts)
        return deltas.cumsum()[:-1]

    def first_covering(self) -> np.ndarray:
        """Return the index of the first range covering each position, or the number of ranges if none does."""
        # Reverse sparse table: cover each range with two power-of-two blocks, then push minima down each level.
        levels = np.frexp(self.high - self.low)[1] - 1
        first_range = np.full(self.size, len(levels))
        for level in range(levels.max(initial=0), -1, -1):
            width = 1 << level
            range_indices = np.flatnonzero(levels == level)
            first_range[width:] = np.minimum(first_range[width:], first_range[:-width])
            np.minimum.at(first_range, self.low[range_indices], range_indices)
            np.minimum.at(first_range, self.high[range_indices] - width, range_indices)
        return first_range


def _dense_rank(column: pa.ChunkedArray) -> np.ndarray:
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def _sum_open_spans(ranges: _ProbeRanges, amounts: pa.ChunkedArray) -> pa.Array:
    filled = amounts.fill_null(0).combine_chunks()
    if not pa.types.is_decimal(filled.type):
        return pa.array(ranges.sum(filled.to_numpy()))
    # Decimals are stored as 128-bit integers. Sum them exactly as four 32-bit words with carry.
    words = np.frombuffer(
        filled.buffers()[1] or b"", "<u4", 4 * len(filled), 16 * filled.offset
    )
    sums, carry = np.empty((ranges.size, 4), "<u4"), 0
    for word_index in range(4):
        carry, sums[:, word_index] = np.divmod(
            ranges.sum(words[word_index::4].astype(np.int64)) + carry, 1 << 32
        )
    return pa.Array.from_buffers(filled.type, ranges.size, [None, pa.py_buffer(sums)])


def _mode_of_open_spans(ranges: _ProbeRanges, spans: pa.Table) -> list[pa.Array]:
    """Return the weighted mode of each probe's open spans, and its total weight."""
    valid_indices = np.flatnonzero(
        spans["value"].is_valid().to_numpy() & (ranges.low < ranges.high)
    )
    value_ranks = _dense_rank(spans["value"])
    first_seen = spans["first"].to_numpy()
    span_order = valid_indices[np.argsort(first_seen[valid_indices], kind="stable")]
    value_offsets = value_ranks[span_order] * (ranges.size + 1)

    # A value's weight and first-seen time are constant between consecutive endpoints of its spans.
    # Each such segment is a mode candidate, and each probe takes the top-ranked segment covering it.
    endpoints, endpoint_indices = np.unique(
        np.concatenate(
            [
                value_offsets + ranges.low[span_order],
                value_offsets + ranges.high[span_order],
            ]
        ),
        return_inverse=True,
    )
    segment_ranges = _ProbeRanges(
        endpoint_indices[: len(span_order)],
        endpoint_indices[len(span_order) :],
        len(endpoints),
    )
    weights = segment_ranges.sum(spans["weight"].take(span_order).to_numpy())
    active_segments = np.flatnonzero(weights > 0)
    earliest_spans = span_order[segment_ranges.first_covering()[active_segments]]
    weights = weights[active_segments]
    priority_order = np.lexsort(
        [value_ranks[earliest_spans], first_seen[earliest_spans], -weights]
    )
    probe_positions = endpoints % (ranges.size + 1)
    candidate_ranges = _ProbeRanges(
        probe_positions[active_segments[priority_order]],
        probe_positions[active_segments[priority_order] + 1],
        ranges.size,
    )
    top_candidates = candidate_ranges.first_covering()
    mode_indices = pa.array(priority_order).take(
        pa.array(top_candidates, mask=top_candidates == len(priority_order))
    )
    return [
        spans["value"].take(earliest_spans).take(mode_indices),
        pa.array(weights).take(mode_indices),
    ]


def _aggregate_partition(
    table: pa.Table,
    keys: Sequence[str],
    probe_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> pa.Table:
    group_ids = np.zeros(len(table), np.int64)
    for key in [*keys, SLICE_COL]:
        group_ids = _dense_rank(
            pa.chunked_array([group_ids * (len(table) + 1) + _dense_rank(table[key])])
        )
    is_probe = table[IS_PROBE_COL].is_valid().to_numpy()
    probes = table.select(probe_cols).filter(is_probe)
    spans = table.filter(~is_probe)

    # Rank the timestamps so that the group id and time fit into a single integer sort key.
    probe_times, time_ranks = np.unique(
        probes[TIME_COL].to_numpy(), return_inverse=True
    )
    group_offsets = group_ids * (len(probe_times) + 1)
    probe_order = np.argsort(group_offsets[is_probe] + time_ranks)
    sort_keys = (group_offsets[is_probe] + time_ranks)[probe_order]
    low, high = (
        sort_keys.searchsorted(
            group_offsets[~is_probe]
            + probe_times.searchsorted(spans[endpoint].to_numpy(), side)
        )
        for endpoint, side in [("start", "left"), ("end", "right")]
    )
    ranges = _ProbeRanges(low, high, len(probes))
    results = [
        *(_sum_open_spans(ranges, spans[name]) for name in sum_cols),
        *_mode_of_open_spans(ranges, spans),
    ]
    return pa.table(
        [*probes.take(probe_order).columns, *results],
        [*probe_cols, *sum_cols, "mode", "mode_weight"],
    )


def _assign_spans_to_slices(
    spans: DataFrame, aggregates: Aggregates, slices: SliceBoundaries
) -> DataFrame:
    """Assign each span to its first and last slice, and pre-aggregate it for the slices in between."""
    if not slices.cuts:
        return spans.withColumn(SLICE_COL, F.lit(0))
    preaggregated = preaggregate_hot_timestamps(
        spans, ["start", "end"], aggregates, slices
    )
    with_slice_range = slices.assign(
        preaggregated, "_from", F.col("start"), F.lit(LOWEST)
    )
    with_slice_range = slices.assign(
        with_slice_range, "_to", F.col("end"), F.lit(HIGHEST)
    )
    endpoint_spans = with_slice_range.withColumn(
        SLICE_COL, F.expr("explode(if(_from = _to, array(_from), array(_from, _to)))")
    )

    range_totals = aggregate_by(
        with_slice_range.filter(slices.is_hot),
        [*slices.keys, "value", "_from", "_to"],
        aggregates,
    )
    # Repartition first, because these few rows can fan out heavily when exploded.
    interior_spans = range_totals.repartition(slices.count).withColumn(
        SLICE_COL,
        F.expr("explode(if(_to - _from > 1, sequence(_from + 1, _to - 1), NULL))"),
    )
    interior_totals = aggregate_by(
        interior_spans, [*slices.keys, "value", SLICE_COL], aggregates
    )
    return union_by_name(
        endpoint_spans.drop("_from", "_to"),
        interior_totals.withColumns({"start": F.lit(LOWEST), "end": F.lit(HIGHEST)}),
    )


def aggregate_open_spans(
    probes: DataFrame,
    spans: DataFrame,
    amount_cols: Sequence[str],
    slices: SliceBoundaries,
) -> DataFrame:
    """Add the sums of ``amount_cols`` and ``weight``, plus ``mode`` and ``mode_weight``, to each probe.

    The mode is the non-null value with the highest total weight. Ties are broken by the earliest
    ``first``, then by the smallest value. If no span is open, the mode is null and the sums are 0.

    Args:
        probes: Rows with the key columns of ``slices`` and a time, all non-null.
        spans: The key columns, inclusive ``start`` and ``end`` times, and ``amount_cols``; optionally
            a ``value`` with its ``weight`` and the time it was ``first`` seen.
        amount_cols: Bigint or decimal columns, wide enough to hold their sums without overflow.
        slices: Slice boundaries computed from the probes and both endpoints of the spans.
    """
    keys = slices.keys
    probe_cols = probes.columns
    sum_cols = [*amount_cols, "weight"]
    aggregates = dict.fromkeys(sum_cols, F.sum) | {"first": F.min}
    sliced_spans = _assign_spans_to_slices(
        spans.select(*keys, "start", "end", "value", *aggregates), aggregates, slices
    )
    sum_types = {name: sliced_spans.schema[name].dataType for name in sum_cols}
    output_schema = schemas.build_schema(
        probes.schema,
        **sum_types,
        mode=spans.schema["value"].dataType,
        mode_weight=schemas.COUNT,
    )
    # Each bucket holds about one slice's worth of rows, so small keys are processed in batches.
    bucket = F.pmod(F.xxhash64(*keys, SLICE_COL), F.lit(slices.count))
    bucketed = union_by_name(
        assign_probes_to_slices(probes, slices), sliced_spans
    ).withColumn("_bucket", bucket)
    return bucketed.groupBy("_bucket").applyInArrow(
        lambda table: _aggregate_partition(table, keys, probe_cols, sum_cols),
        output_schema,
    )
