"""Skew-resistant joins that bound the work per task, even for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from featureloom.operators.skew import salted_lookup_join

_MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES, _FIELD_BYTES = 24, 8


def _estimate_size_bytes(df: DataFrame, max_rows: int | None) -> int:
    """Return an upper bound on the in-memory size of ``df``, in bytes."""
    fixed_row_bytes = _ROW_BYTES + _FIELD_BYTES * len(df.columns)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if max_rows is not None and not variable_width_cols:
        return fixed_row_bytes * max_rows
    byte_lengths = (
        F.coalesce(F.octet_length(df[name].cast("string")), F.lit(0))
        for name in variable_width_cols
    )
    return (
        df.agg(F.sum(sum(byte_lengths, F.lit(fixed_row_bytes).cast("long")))).collect()[
            0
        ][0]
        or 0
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which should be cheap to read twice and have few rows per join key.

    ``lookup_df`` is scanned to estimate its size, unless ``max_rows`` bounds its row count and all its
    columns are numeric or boolean. Up to 32 MB it is broadcast; above that both sides are shuffled, with
    the hot keys of ``rows`` salted. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if _estimate_size_bytes(lookup_df, max_rows) <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_lookup_join(rows, lookup_df, keys, how)


def assign_tiles(
    member_id: Column,
    is_left: Column,
    left_count: Column,
    right_count: Column,
    tile_size: int,
) -> Column:
    """Explode a group member into its tile ids for a tiled cross join within the group. Use in a ``select``.

    The ``left_count`` by ``right_count`` comparison matrix is partitioned into tiles of about ``tile_size``
    by ``tile_size``. A left member is replicated across one row of tiles and a right member across one
    column, chosen by hashing ``member_id``, so each pair is compared in exactly one tile.
    """
    n_tile_rows = F.ceil(left_count / tile_size)
    n_tile_cols = F.ceil(right_count / tile_size)
    tile_row = F.pmod(F.xxhash64(member_id), n_tile_rows)
    tile_col = F.pmod(F.xxhash64(member_id), n_tile_cols)
    row_tiles = F.sequence(tile_row * n_tile_cols, (tile_row + 1) * n_tile_cols - 1)
    col_tiles = F.sequence(
        tile_col, tile_col + (n_tile_rows - 1) * n_tile_cols, n_tile_cols
    )
    return F.explode(F.when(is_left, row_tiles).otherwise(col_tiles))
