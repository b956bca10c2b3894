"""Numeric helpers for finiteness checks, exactly rounded ratios and null-safe counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 2
RATIO_DECIMALS = 4


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return F.when(is_finite(number), number)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding exactly to four decimals (half to even). Return 0 if the ratio is undefined.

    Scaling before the division puts every tie on a half-integer, which a double represents exactly.
    """
    scale = 10.0**RATIO_DECIMALS
    return F.coalesce(
        F.rint(F.try_divide(numerator * scale, denominator)) / scale, F.lit(0.0)
    )


def zero_if_null(count: Column | str) -> Column:
    """Replace a null ``count``, such as one from an outer join or an empty sum, with 0."""
    return F.coalesce(count, F.lit(0))
