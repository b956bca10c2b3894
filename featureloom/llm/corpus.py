"""Document id and text handling shared by all corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.llm.joins import lookup


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``order_col`` for each key.

    The duplicate check reads only the key column, so full rows are not shuffled when keys are already unique.
    """
    non_null_df = df.filter(F.col(key_col).isNotNull())
    total_count, distinct_count = non_null_df.agg(
        F.count(key_col), F.count_distinct(key_col)
    ).collect()[0]
    if total_count == distinct_count:
        return non_null_df
    rank_col = f"rank_{uuid.uuid4().hex}"
    tiebreak_col = f"row_{uuid.uuid4().hex}"
    window = Window.partitionBy(key_col).orderBy(
        F.desc(order_col), F.desc(tiebreak_col)
    )
    ranked_df = non_null_df.withColumn(
        tiebreak_col, F.to_json(F.struct("*"))
    ).withColumn(rank_col, F.row_number().over(window))
    return ranked_df.filter(F.col(rank_col) == 1).drop(rank_col, tiebreak_col)


def prepare_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id`` cast to long, a non-null ``text`` and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text.alias("text"),
            *extra_cols,
        )
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with all columns nested in a ``doc`` struct to avoid name collisions."""
    return deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("doc")
    )


def unpack_documents(
    packed_df: DataFrame, overrides: Mapping[str, Column]
) -> DataFrame:
    """Flatten the ``doc`` struct from :func:`pack_documents`, adding or replacing the columns in ``overrides``."""
    doc_cols = {
        name: F.col("doc")[name] for name in packed_df.schema["doc"].dataType.names
    }
    return packed_df.select(
        *(value.alias(name) for name, value in {**doc_cols, **overrides}.items())
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, preserving all columns."""
    return lookup(
        pack_documents(docs), excluded_df.select("doc_id"), ["doc_id"], "anti"
    ).select("doc.*")
