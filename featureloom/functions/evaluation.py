"""Helpers that ensure an expensive expression is evaluated only once per row.

A Column is an unevaluated expression: Spark evaluates it at every reference and inlines it into
every filter on its result. For JSON parsing, this multiplies the cost many times over.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it. Use in a select."""
    # A generator blocks predicate pushdown, even when it yields a single row.
    return F.explode_outer(F.array(value))


def build_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
