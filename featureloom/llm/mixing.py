"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Each source is allocated a share of the word budget proportional to its weight. A source too small for its
share is capped at a maximum number of epochs, and the shortfall is redistributed among the other sources
until all targets are feasible. A source's documents are then repeated once per full epoch and sampled for
the remaining fractional epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.evaluation import build_struct
from featureloom.llm.corpus import pack_documents, prepare_documents, unpack_documents
from featureloom.llm.joins import lookup
from featureloom.llm.staging import stage
from featureloom.llm.text import words
from featureloom.operators.timeline import aggregate_preceding_rows

# Each source is sampled in independent random strata of about this many documents to avoid hot keys.
_STRATUM_DOCUMENTS = 256
# Documents above this share of their stratum are considered first, so smaller ones can fill the remaining quota.
_LARGE_DOCUMENT_SHARE = 0.1


def _source_key() -> Column:
    """Return the source column as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin and return ``source`` and ``weight`` columns.

    Sources are sorted in code point order, nulls last. Their number is unbounded (for example, one per
    host), so they are ranked in slices.
    """
    sources = stage(
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("corpus", F.lit(0))
    )
    sort_keys = [F.isnull("source").cast("int"), F.coalesce("source", F.lit(""))]
    ranked = aggregate_preceding_rows(
        sources.withColumn("ahead", F.lit(1)), ["corpus"], sort_keys, {"ahead": F.sum}
    )
    cycle_index = (F.coalesce("ahead", F.lit(0)) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight at which ``sources``, each limited to its ``cap``, sum to ``budget``."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= level * F.col("weight")
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).collect()[0]
        if num_capped <= prev_num_capped or not uncapped_weight:
            return level
        level = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _source_targets(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    max_weights = weights.groupBy(_source_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    valid_weight = F.when(
        (F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight")
    ).otherwise(0.0)
    weighted = totals.join(max_weights, "source", "left").withColumn(
        "weight", valid_weight
    )
    sources = stage(
        weighted.withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    level = _solve_water_filling(
        sources, scale * (sources.agg(F.sum("source_size")).collect()[0][0] or 0)
    )
    target = F.least(F.col("cap"), level * F.col("weight"))
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _greedy_fill_quota(candidates: Column, quota: Column, total_size: Column) -> Column:
    """Greedily select ``candidates`` whose sizes sum to about ``quota``, returning a 1/0 flag for each.

    Candidates are visited in order. One is selected if it fits, or if overshooting with it gets at least as
    close to the quota as selecting all the remaining candidates would.
    """

    def step(acc: Column, candidate: Column) -> Column:
        size, deficit = candidate["size"], acc["missing"]
        remaining = acc["later"] - size
        selected = (
            (deficit > 0)
            & (size - deficit <= F.greatest(deficit - remaining, F.lit(0)))
        ).cast("int")
        return build_struct(
            {
                "missing": deficit - selected * size,
                "later": remaining,
                "taken": F.array_append(acc["taken"], selected),
            }
        )

    initial = build_struct(
        {"missing": quota, "later": total_size, "taken": F.array().cast("array<int>")}
    )
    return F.aggregate(candidates, initial, step, lambda acc: acc["taken"])


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to repeat each document so that the mix of sources matches ``weights``.

    The mixture targets ``scale`` times the corpus word count, or as many words as ``max_epochs`` allows.
    ``weights`` has columns ``source`` and ``weight``. Sources without a positive, finite weight are not
    sampled. If a source has several weights, the maximum is used.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the words allocated
    to the source), ``repeats`` and ``taken`` (size times repeats). The result is deterministic for a given
    seed, regardless of partitioning. Null is treated as a regular source, and empty or null text has size 0.
    Null and duplicate ids, other columns and empty tables follow the rules of :mod:`featureloom.llm`.
    """
    if scale < 0 or max_epochs < 0:
        raise ValueError("scale and max_epochs cannot be negative")
    word_count = F.size(words(F.col("text"))).cast("long")
    doc_sizes = stage(
        prepare_documents(docs, "source").select(
            "doc_id", _source_key(), word_count.alias("size")
        )
    )
    with_targets = lookup(
        doc_sizes, _source_targets(doc_sizes, weights, scale, max_epochs), ["source"]
    )

    stratum = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"),
        F.ceil(F.col("documents") / _STRATUM_DOCUMENTS),
    )
    strata = with_targets.groupBy(
        "source", "source_size", "target", stratum.alias("stratum")
    ).agg(
        F.collect_list(F.struct("doc_id", "size")).alias("members"),
        F.sum("size").alias("total"),
    )

    def add_sort_keys(doc: Column) -> Column:
        is_small = doc["size"] <= _LARGE_DOCUMENT_SHARE * F.col("total")
        random_key = F.xxhash64(doc["doc_id"], F.lit(seed))
        return build_struct(
            {
                "is_small": is_small,
                "draw": random_key,
                "doc_id": doc["doc_id"],
                "size": doc["size"],
            }
        )

    epochs = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_epochs)),
    )
    ordered = strata.withColumn(
        "members", F.sort_array(F.transform("members", add_sort_keys))
    )
    extra = _greedy_fill_quota(
        F.col("members"), (epochs - F.floor(epochs)) * F.col("total"), F.col("total")
    )
    flagged = ordered.select(
        "source",
        "source_size",
        "target",
        F.inline(F.arrays_zip("members", extra.alias("extra"))),
    )
    repeats = F.floor(epochs) + F.col("extra")
    return flagged.select(
        "members.doc_id",
        F.col("source.name").alias("source"),
        "members.size",
        "source_size",
        "target",
        repeats.alias("repeats"),
        (repeats * F.col("members.size")).alias("taken"),
    )


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixture by repeating each document the number of times given in ``plan``.

    The ``epoch`` column numbers a document's copies from 0 and replaces any existing column of that name.
    """
    selected = lookup(
        pack_documents(docs),
        stage(plan.filter("repeats > 0").select("doc_id", "repeats")),
        ["doc_id"],
    )
    copies = selected.select(
        "doc", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("epoch")
    )
    return unpack_documents(copies, {"epoch": F.col("epoch")})
