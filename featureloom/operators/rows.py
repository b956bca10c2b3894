"""DataFrame helpers for deduplicating, combining and caching rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``order_by`` order, with nulls last.

    Spark plans a filter on ``row_number() = 1`` as a window group limit on both sides of the shuffle,
    so each map task shuffles one row per key regardless of the number of duplicates.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked = rows.withColumn("_rank", F.row_number().over(latest_first_window))
    return ranked.where("_rank = 1").drop("_rank")


def newest(rows: DataFrame, column: str) -> datetime | None:
    """Collect the maximum timestamp in ``column``. Filters using it as a literal are pushed down to the scan."""
    return rows.agg(F.max(column)).collect()[0][0]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge the columns of several single-row ``summaries`` into one row, computing them concurrently."""
    unioned = union_by_name(*summaries)
    return unioned.selectExpr(
        *(f"first(`{name}`, true) AS `{name}`" for name in unioned.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so its size is known and no Python worker starts."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so executor loss only causes recomputation."""
    # Pack the columns into one struct; otherwise Spark would try to compress every string column.
    packed = rows.select(F.struct("*").alias("row")).persist()
    try:
        yield packed.select("row.*")
    finally:
        packed.unpersist()
