"""Exact quantiles without sorting or collecting a group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.evaluation import evaluate_once
from featureloom.operators.skew import salted_lookup_join
from featureloom.sources.scratch import staged

# Bins per natural-log unit, which makes each bin's width about 0.1% of its values.
_BINS_PER_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per non-null key, with a column for each quantile of the integer ``value_col``.

    Quantile ``q`` of ``n`` values is the value at rank ``ceil(q * n)``, without interpolation.
    Spark's built-in exact percentile holds a whole group in one task's memory. Instead, the first pass
    builds a logarithmic histogram (fewer than 90,000 bins for 64-bit integers) and finds each quantile's
    bin and its rank within that bin. The second pass counts rows per distinct value in those bins only.
    """
    abs_bin = F.floor(F.log1p(F.abs(F.col(value_col).cast("double"))) * _BINS_PER_UNIT)
    signed_bin = F.when(F.col(value_col) < 0, -abs_bin).otherwise(abs_bin)
    binned = df.select(
        *keys, value_col, evaluate_once(signed_bin).alias("_bin")
    ).filter("_bin IS NOT NULL")

    key_window = Window.partitionBy(*keys)
    histogram = (
        binned.groupBy(*keys, "_bin")
        .count()
        .select(
            "*",
            (F.sum("count").over(key_window.orderBy("_bin")) - F.col("count")).alias(
                "_below"
            ),
            F.sum("count").over(key_window).alias("_total"),
        )
    )
    target_ranks = [
        F.expr(f"(_total * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}")
        for q in quantiles.values()
    ]
    target_bins = (
        histogram.select(
            "*", F.posexplode(F.array(*target_ranks)).alias("_quantile", "_position")
        )
        .withColumn("_position", F.col("_position") - F.col("_below"))
        .filter("_position BETWEEN 1 AND count")
        .select(*keys, "_bin", "_quantile", "_position")
    )

    candidates = salted_lookup_join(
        binned.groupBy(binned.columns).count(),
        staged(target_bins),
        [*keys, "_bin"],
        "inner",
    )
    value_window = Window.partitionBy(*keys, "_quantile").orderBy(value_col)
    at_or_above_rank = (
        candidates.groupBy(*keys, "_quantile", "_position", value_col)
        .agg(F.sum("count").alias("count"))
        .withColumn("_reached", F.sum("count").over(value_window))
        .filter("_reached >= _position")
    )
    quantile_exprs = [
        F.min(F.when(F.col("_quantile") == index, F.col(value_col))).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return at_or_above_rank.groupBy(*keys).agg(*quantile_exprs)
