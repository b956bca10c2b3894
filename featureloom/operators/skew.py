"""Data skew handling: detect hot keys and split them across tasks.

A shared id such as ``guest`` can account for a third of a table. Aggregations tolerate this because Spark
partially aggregates before the shuffle. Windows and joins do not: they send all rows of a key to one task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.operators.rows import cached, create_literal_df
from featureloom.schemas import COUNT, build_schema

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Session config key for the minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_KEY = "spark.featureloom.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 20_000
_LARGE_SLICE_ROWS = 1_000_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_MAX_HOT_KEYS = 1 << 16
_SALT_COUNTS_SCHEMA = build_schema(_hot_key=COUNT, _salts=COUNT)


def _get_min_slice_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS))
    )


def _get_sampling_rate(df: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / _get_min_slice_rows(df))


def _get_target_slice_count(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def synthetic_row_hash() -> Column:
    """Return a substitute row hash for sampling, which is just as uniform but reads no columns."""
    return F.xxhash64(F.monotonically_increasing_id())


def _sort_key_columns(keys: Sequence[str], order_by: Sequence[Column]) -> list[Column]:
    return [
        column.alias(f"_{i}")
        for i, column in enumerate([F.expr(_key_hash_sql(keys)), *order_by])
    ]


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split each hot key into consecutive slices of roughly equal size.

    Boundaries are estimated from a sample, which affects only load balancing and never the result.

    Attributes:
        keys: The key columns.
        count: The number of slices needed for the rows of all keys combined.
        cuts: Sorted boundaries ``(key hash, *order_by)`` at which a new slice begins.
        position_type: The Spark SQL type of a boundary.
    """

    keys: tuple[str, ...]
    count: int
    cuts: tuple[tuple, ...] = ()
    position_type: str = ""

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], row_count: int
    ) -> SliceBoundaries:
        """Size slices for ``row_count`` rows with no hot keys, targeting at most a million rows each."""
        target_count = max(
            _get_target_slice_count(df), math.ceil(row_count / _LARGE_SLICE_ROWS)
        )
        return cls(
            tuple(keys), max(1, min(target_count, row_count // _get_min_slice_rows(df)))
        )

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
    ) -> SliceBoundaries:
        """Sample ``df`` in one pass and split its hot keys by ``order_by`` (non-null integers or strings).

        Only samples of hot keys are collected to the driver, a few per slice.
        """
        sampling_rate = _get_sampling_rate(df)
        with cached(
            df.select(_sort_key_columns(keys, order_by)).sample(sampling_rate, seed=1)
        ) as sample:
            sample_size = sample.count()
            unsplit = cls.uncut(df, keys, round(sample_size / sampling_rate))
            if unsplit.count == 1:
                return unsplit
            stride = min(_SAMPLES_PER_SLICE, sample_size // unsplit.count)
            subsample = sample.sample(stride * unsplit.count / sample_size, seed=2)
            hot_keys = subsample.groupBy("_0").count().filter(F.col("count") > stride)
            candidates = sorted(
                map(tuple, subsample.join(hot_keys, "_0", "semi").collect())
            )[::stride]
        # A key that spans two consecutive candidate boundaries fills at least one whole slice.
        boundaries = {
            current
            for previous, current in pairwise(candidates)
            if previous[0] == current[0]
        }
        return replace(
            unsplit,
            cuts=tuple(sorted(boundaries)),
            position_type=sample.schema.simpleString(),
        )

    @property
    def is_hot(self) -> Column:
        """A predicate that is true for rows whose key is split into slices."""
        hash_literals = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return F.expr(
            f"{_key_hash_sql(self.keys)} IN ({hash_literals})" if self.cuts else "false"
        )

    def assign(self, df: DataFrame, output_col: str, *order_by: Column) -> DataFrame:
        """Add each row's slice id as ``output_col``: increasing with ``order_by`` for hot keys, otherwise 0."""
        if not self.cuts:
            return df.withColumn(output_col, F.lit(0))
        boundaries_json = json.dumps(
            [
                {f"_{i}": value for i, value in enumerate(boundary)}
                for boundary in self.cuts
            ]
        )
        sort_key = F.when(
            self.is_hot, F.struct(*_sort_key_columns(self.keys, order_by))
        ).cast(self.position_type)
        result = df.withColumns(
            {
                "_cuts": F.from_json(
                    F.lit(boundaries_json), f"array<{self.position_type}>"
                ),
                "_position": sort_key,
                output_col: F.lit(0),
            }
        )
        # Binary search for the number of boundaries at or before the sort key, one bit per projection.
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate_sql = f"{output_col} + {1 << bit}"
            step_sql = f"if(get(_cuts, {candidate_sql} - 1) <= _position, {candidate_sql}, {output_col})"
            result = result.withColumn(output_col, F.expr(step_sql))
        return result.drop("_cuts", "_position")


@dataclass(frozen=True)
class HotKeys:
    """Keys large enough to fill multiple slices, with the salt count for each.

    Salting affects only how a join is distributed and never its result, so an instance can be reused
    across iterations or micro-batches with a similar key distribution.

    Attributes:
        salts: ``(key hash, salt count)`` pairs, for the largest keys only.
    """

    salts: tuple[tuple[int, int], ...] = ()

    @classmethod
    def from_counts(
        cls, key_counts: DataFrame, keys: Sequence[str], count_col: str
    ) -> HotKeys:
        """Identify hot keys from precomputed per-key row counts in ``count_col``."""
        return cls._largest(
            key_counts.select(
                F.expr(_key_hash_sql(keys)).alias("key"), F.col(count_col).alias("rows")
            )
        )

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect the hot keys of ``df`` in one pass by estimating row counts from a small sample."""
        sampling_rate = _get_sampling_rate(df)
        sample = df.select(F.expr(_key_hash_sql(keys)).alias("key")).sample(
            sampling_rate, seed=1
        )
        return cls._largest(
            sample.groupBy("key").agg((F.count("*") / sampling_rate).alias("rows"))
        )

    @classmethod
    def _largest(cls, key_counts: DataFrame) -> HotKeys:
        salt_count = F.least(
            F.floor(F.col("rows") / _get_min_slice_rows(key_counts)),
            F.lit(_get_target_slice_count(key_counts)),
        )
        hot_keys = (
            key_counts.withColumn("salts", salt_count)
            .filter("salts > 1")
            .orderBy(F.desc("rows"))
            .limit(_MAX_HOT_KEYS)
        )
        return cls(tuple((row.key, row.salts) for row in hot_keys.collect()))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Rows of each hot key are distributed across its salts, and only the matching lookup rows are replicated.
    Adaptive query execution cannot split a skewed key when ``lookup_df`` comes directly from an aggregation,
    which is the usual case here. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. If ``hot`` is omitted,
    hot keys are detected by sampling ``df``.
    """
    hot = hot or HotKeys.measure(df, keys)
    if not hot.salts:
        return df.join(lookup_df, list(keys), how)
    salt_counts = F.broadcast(
        create_literal_df(df.sparkSession, hot.salts, _SALT_COUNTS_SCHEMA)
    )

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_side.join(
            salt_counts, F.expr(f"{_key_hash_sql(keys)} = _hot_key"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop(
            *_SALT_COUNTS_SCHEMA.names
        )

    salted_df = add_salt(
        df,
        F.when(F.isnull("_salts"), 0).otherwise(
            F.pmod(F.xxhash64(F.struct("*")), "_salts")
        ),
    )
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.expr("sequence(0L, coalesce(_salts, 1) - 1)"))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")
