import math
import random
from collections import Counter

import pytest

from featureloom.llm import queries
from featureloom.llm.mixing import assign_cyclic_weights, plan_mixture, repeat_documents
from tests.builders import read_table, make_df_from_ddl
from tests.comparison import index_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split,
    add_duplicate_and_null_ids,
)


def reference_mixture_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: 1 + index % 3 for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while uncapped_weights:
        budget_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if budget_per_weight * weight > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]
    return targets


def assert_valid_mixture(rows_by_id, docs, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in docs:
        source_sizes[source] += len(split(text))
        sampled_sizes[source] += rows_by_id[doc_id]["taken"]
    targets = reference_mixture_targets(source_sizes)
    assert len(rows_by_id) == len(docs)
    for doc_id, text, source in docs:
        row = rows_by_id[doc_id]
        epochs = targets[source] / max(source_sizes[source], 1)
        assert (row["size"], row["source_size"]) == (
            len(split(text)),
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == row["repeats"] * row["size"] and row["repeats"] in (
            math.floor(epochs),
            math.ceil(epochs),
        )
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)


def test_mixture_approximates_targets_on_edge_cases_and_skewed_source(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900
        + ["Z", "a", "\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}", None] * 120
        + ["tiny"] * 3
    )
    texts = ["word " * rng.randint(1, 200) for _ in sources] + [
        "long " * 30_000,
        None,
        *EDGE_CASE_TEXTS,
    ]
    sources += ["hot", "wordless", *[""] * len(EDGE_CASE_TEXTS)]
    docs = add_duplicate_and_null_ids(make_documents_df(spark, texts, sources))
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    rows_by_id = index_by_key(plan_mixture(docs, weights_df), "doc_id")
    assert_valid_mixture(
        rows_by_id, list(zip(range(len(texts)), texts, sources)), tolerance=0.02
    )
    assert (
        index_by_key(plan_mixture(docs.repartition(5), weights_df), "doc_id")
        == rows_by_id
    )
    assert index_by_key(plan_mixture(docs, weights_df, seed=1), "doc_id") != rows_by_id


def test_cyclic_weights_rank_high_cardinality_sources_in_slices(spark, tiny_slices):
    names = [
        "",
        "\N{GRINNING FACE}",
        "\N{REPLACEMENT CHARACTER}",
        *(f"host{i}" for i in range(300)),
    ]
    sources = [*sorted(names), None]
    weights_df = assign_cyclic_weights(
        make_documents_df(spark, ["text"] * 2 * len(sources), sources[::-1] * 2),
        (1, 2, 3),
    )
    assert "_cuts" in weights_df._jdf.queryExecution().analyzed().toString()
    assert dict(values(weights_df, "source", "weight")) == {
        source: 1 + index % 3 for index, source in enumerate(sources)
    }


def test_infeasible_budget_caps_weighted_sources_at_max_epochs(spark):
    docs = make_documents_df(
        spark, ["a b", "c d e", "f", "g"], ["x", "y", "unlisted", "nan"]
    )
    weights_df = make_df_from_ddl(
        spark,
        "source string, weight double",
        [("x", 1.0), ("y", 5.0), ("y", None), ("nan", math.nan)],
    )
    mixture_df = repeat_documents(
        docs, plan_mixture(docs, weights_df, scale=10, max_epochs=2)
    )
    assert mixture_df.columns == [*docs.columns, "epoch"]
    assert values(mixture_df, "doc_id", "epoch", "size") == [
        (doc_id, epoch, "own size") for doc_id in (0, 1) for epoch in (0, 1)
    ]


def test_mixture_approximates_targets_on_sample_data(spark, medium_data):
    docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(medium_data, "documents")
    ]
    assert_valid_mixture(
        index_by_key(queries.source_mixture(spark, medium_data), "doc_id"),
        docs,
        tolerance=0.02,
    )
