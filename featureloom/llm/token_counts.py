"""Exact token counts without encoding the corpus.

Tokens never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens. Spark
pre-tokenizes the texts, the tokenizer runs once per distinct pre-token, and the resulting counts are joined
to each document's pre-token frequencies. Token id sequences are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import evaluate_once
from featureloom.llm.corpus import prepare_documents
from featureloom.llm.pre_tokens import PreTokenizer, read_tokenizer
from featureloom.llm.staging import stage
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.sources.scratch import temporary_dir

_ROW_BYTES = 48


def _count_pre_tokens(docs: DataFrame, pre_tokens: Column) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``pre_token`` and ``frequency`` by run-length encoding sorted pre-tokens.

    An empty text produces one row with a null pre-token.
    """
    sorted_tokens = F.col("ordered")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    tokenized = docs.select(
        "doc_id", n_bytes, evaluate_once(F.sort_array(pre_tokens)).alias("ordered")
    )
    run_ends = F.transform(
        sorted_tokens,
        lambda token, i: F.when(
            ~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i
        ).otherwise(-1),
    )
    runs = tokenized.withColumn("ends", evaluate_once(F.array_remove(run_ends, -1)))
    runs = runs.select("*", F.posexplode_outer("ends").alias("run", "at"))
    frequency = "at - coalesce(get(ends, run - 1), -1) AS frequency"
    return runs.selectExpr(
        "doc_id", "n_bytes", "get(ordered, at) AS pre_token", frequency
    )


def _with_token_counts(vocabulary: DataFrame, tokenizer: PreTokenizer) -> DataFrame:
    broadcast_definition = vocabulary.sparkSession.sparkContext.broadcast(
        tokenizer.definition
    )
    load_counter = tokenizer.load_counter

    @F.arrow_udf("long")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fn = load_counter(broadcast_definition.value)
        for batch in batches:
            yield pa.array(map(count_fn, batch.to_pylist()), pa.int64())

    return vocabulary.withColumn("pieces", count_subwords("pre_token"))


def _is_frequent(vocabulary: DataFrame, max_bytes: int) -> Column:
    """Build a predicate selecting the most frequent pre-tokens that fit within ``max_bytes``."""
    frequency_bucket = F.floor(F.log2("count"))
    bucket_sizes = vocabulary.groupBy(frequency_bucket).agg(
        F.sum(F.octet_length("pre_token") + _ROW_BYTES)
    )
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return frequency_bucket > bucket
    return F.lit(True)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_path`` is a local file supported by :func:`read_tokenizer`. Counts match the tokenizer's own
    library with no added special tokens, truncation or padding. The most frequent pre-tokens would be hot
    keys, so up to ``broadcast_bytes`` of them are broadcast. The rest use a shuffle join.

    An empty or null text has 0 bytes and 0 tokens. Null and duplicate ids, extra columns and empty inputs
    are handled as described in :mod:`featureloom.llm`.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    docs = prepare_documents(docs)
    pre_tokens = tokenizer.split(F.col("text"))
    with temporary_dir(docs.sparkSession, "token-counts") as work_dir:
        pre_token_counts = (
            docs.select(F.explode(pre_tokens).alias("pre_token"))
            .groupBy("pre_token")
            .count()
        )
        vocabulary = stage(_with_token_counts(pre_token_counts, tokenizer), work_dir)
        is_frequent = _is_frequent(vocabulary, broadcast_bytes)
        frequent = vocabulary.filter(is_frequent).drop("count")
        rare = vocabulary.filter(~is_frequent)

        token_count = F.col("frequency") * F.col("pieces")
        joined = _count_pre_tokens(docs, pre_tokens).join(
            F.broadcast(frequent), "pre_token", "left"
        )
        unmatched_pre_token = F.when(F.isnull("pieces"), F.col("pre_token")).alias(
            "pre_token"
        )
        sums = joined.groupBy("doc_id", "n_bytes", unmatched_pre_token).agg(
            F.sum(token_count).alias("n"), F.max("frequency").alias("frequency")
        )
        sums = stage(sums, work_dir)

        hot_keys = HotKeys.from_counts(rare, ["pre_token"], "count")
        rare_matches = salted_lookup_join(
            sums.filter("pre_token IS NOT NULL"),
            rare.drop("count"),
            ["pre_token"],
            "inner",
            hot_keys,
        )
        subtotals = sums.filter("pre_token IS NULL").unionByName(
            rare_matches.withColumn("n", token_count).drop("pieces")
        )
        return stage(
            subtotals.groupBy("doc_id", "n_bytes").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens")
            )
        )
