"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import evaluate_once
from featureloom.llm.joins import lookup
from featureloom.llm.positional_index import PositionalIndex, tokens
from featureloom.llm.staging import stage
from featureloom.sources.scratch import temporary_dir


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``words`` for each sliding window over the benchmark items.

    Identical windows share a ``phrase_id``. An item shorter than ``window_words`` yields a single window,
    and an item with no words yields none.
    """
    items_df = benchmark.select(
        "item_id", evaluate_once(tokens(F.col("text"))).alias("tokens")
    ).filter("size(tokens) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("tokens") - window_words + 1, F.lit(1))
    )
    windows_df = items_df.withColumn("start", F.explode(starts)).withColumn(
        "words", F.slice("tokens", "start", window_words)
    )
    return windows_df.select(
        "item_id", F.xxhash64(F.concat_ws(" ", "words")).alias("phrase_id"), "words"
    )


def measure_indexed_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    slack: int = 2,
) -> DataFrame:
    """Like :func:`measure_contamination`, but takes a prebuilt index that can be reused across benchmarks."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows_df = stage(build_benchmark_windows(benchmark, window_words))
    matches_df = index.search(windows_df.select("phrase_id", "words").distinct(), slack)

    covered_df = matches_df.select(
        "doc_id", "is_exact", F.explode(F.sequence("first", "last")).alias("position")
    )
    positions_df = covered_df.groupBy("doc_id", "position").agg(
        F.bool_or("is_exact").alias("is_hit")
    )
    hit_counts_df = positions_df.groupBy("doc_id").agg(
        F.count_if("is_hit").alias("n_hit"), F.count("*").alias("n_near")
    )
    phrase_items_df = windows_df.select(
        "phrase_id", F.col("item_id").cast("string").alias("item_id")
    ).distinct()
    exact_matches_df = lookup(
        matches_df.filter("is_exact").select("doc_id", "phrase_id").distinct(),
        phrase_items_df,
        ["phrase_id"],
    )
    item_ids_df = exact_matches_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    report_df = (
        index.lengths()
        .join(hit_counts_df, "doc_id", "left")
        .join(item_ids_df, "doc_id", "left")
        .fillna(0, ["n_hit", "n_near"])
    )
    return report_df.withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("n_hit") > 0,
        }
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slack: int = 2
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns one row per document:

    - ``doc_id`` and ``n_words``. ASCII case and ASCII punctuation are ignored.
    - ``n_hit``: number of words covered by an exact match of ``window_words`` consecutive words of an item.
    - ``n_near``: like ``n_hit``, but also counting proximity matches, where each word may be offset by up
      to ``slack`` positions.
    - ``item_ids``: ids of the items with an exact match, as sorted strings.
    - ``contaminated``: whether ``n_hit`` is positive.

    Empty and null texts have no words, in both documents and benchmark items. Items that share an id count
    as one. An item with a null id contributes to the counts but is omitted from ``item_ids``. See
    :mod:`featureloom.llm` for how null and duplicate document ids, extra columns and empty tables are handled.
    """
    with temporary_dir(docs.sparkSession, "index") as work_dir:
        index = PositionalIndex.build(docs, (work_dir / "postings").path)
        return stage(
            measure_indexed_contamination(
                index, benchmark, window_words=window_words, slack=slack
            )
        )
