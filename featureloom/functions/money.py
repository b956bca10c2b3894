"""Overflow-safe price sums that are rounded once and are independent of row order.

A price is interpreted as the decimal representation of its double. No single decimal type covers that range, so
each price is split into separately summed terms: its fractional part, and its integer part in 90-bit limbs.
Below about 1e27 the integer part fits in one limb. Null, NaN and infinite values count as 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.numbers import MONEY_DECIMALS, finite_or_null, is_finite

# Features use ``F.bround`` (round half to even); labels use ``F.round`` (round half away from zero).
Rounding = Callable[[Column, int], Column]

_LIMB_BITS = 90
_LIMB_BASE = 2.0**_LIMB_BITS
_FRACTION = "decimal(38,25)"
_WHOLE = "decimal(38,0)"
# Prices too small for the fraction's scale are clamped to this magnitude so that they still break rounding ties.
_NEGLIGIBLE_AMOUNT = 1e-25
# Every double of at least this magnitude is an integer.
_DOUBLE_INTEGER_THRESHOLD = 2.0**53
# Upper bound on the sum of the fractional parts in one group.
_MAX_FRACTION_SUM = 10**11 - 1


def _fractional_part(price: Column) -> Column:
    magnitude = F.abs(price)
    small_price_fraction = (
        F.signum(price) * F.greatest(magnitude, F.lit(_NEGLIGIBLE_AMOUNT))
    ).cast(_FRACTION)
    large_price_fraction = (price.cast("decimal(34,18)") % 1).cast(_FRACTION)
    return F.when(magnitude < 1, small_price_fraction).when(
        magnitude < _DOUBLE_INTEGER_THRESHOLD, large_price_fraction
    )


def _integer_limb(price: Column, limb_index: int) -> Column:
    scaled = finite_or_null(price) / _LIMB_BASE**limb_index % _LIMB_BASE
    return (scaled - scaled % 1).cast(_WHOLE)


def exceeds_one_limb(price: Column) -> Column:
    """Check whether ``price`` is too large for a single limb or is not finite."""
    return (price >= _LIMB_BASE) | (price <= -_LIMB_BASE)


def count_required_limbs(events_df: DataFrame) -> int:
    """Return the number of limbs needed for the integer part of the largest absolute ``price`` in ``events_df``."""
    max_abs_price = events_df.agg(
        F.max(F.abs(finite_or_null(F.col("price"))))
    ).collect()[0][0]
    return max(1, math.ceil(math.frexp(max_abs_price or 0)[1] / _LIMB_BITS))


def split_sum_terms(price: Column, num_limbs: int) -> dict[str, Column]:
    """Split ``price`` into named decimal terms for :func:`total`. Running sums can add and subtract them without drift."""
    return {"_fraction": _fractional_part(price)} | {
        f"_place{i}": _integer_limb(price, i) for i in range(num_limbs)
    }


def total(term_sums: Sequence[Column | str], rounding: Rounding = F.bround) -> Column:
    """Combine summed :func:`split_sum_terms` terms into a double rounded to two decimals. Nulls count as 0."""
    fraction, low_limb, *high_limbs = (F.coalesce(term, F.lit(0)) for term in term_sums)
    # Round the fraction together with enough of the integer part to give it the same sign as the total.
    clamped_limb = F.greatest(
        F.least(low_limb, F.lit(_MAX_FRACTION_SUM)), F.lit(-_MAX_FRACTION_SUM)
    ).cast("decimal(11,0)")
    rounded = rounding(fraction.cast("decimal(37,25)") + clamped_limb, MONEY_DECIMALS)
    amount = F.coalesce(
        F.try_add(rounded, low_limb - clamped_limb).cast("double"),
        low_limb.cast("double"),
    )
    for limb_index, limb in enumerate(high_limbs, start=1):
        amount += limb.cast("double") * _LIMB_BASE**limb_index
    return amount


def sum_of(price: Column, rounding: Rounding = F.bround) -> Column:
    """Return an aggregate expression that computes the :func:`total` of a group's prices."""
    return total(
        [F.sum(term) for term in split_group_sum_terms(price).values()], rounding
    )


def split_group_sum_terms(price: Column) -> dict[str, Column]:
    """Split like :func:`split_sum_terms`, but keep all higher limbs in one double. Only for sums that never subtract."""
    high_part = F.when(is_finite(price), (price - price % _LIMB_BASE) / _LIMB_BASE)
    return split_sum_terms(price, 1) | {"_beyond": high_part}
