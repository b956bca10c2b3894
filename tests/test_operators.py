"""Test the generic operators against brute-force results on data with skewed keys, skewed timestamps and ties."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.operators import absorption
from featureloom.operators.absorption import compute_absorption_probabilities
from featureloom.operators.components import connected_components
from featureloom.operators.quantiles import exact_quantiles
from featureloom.operators.skew import SliceBoundaries, salted_lookup_join
from featureloom.operators.spans import aggregate_open_spans
from featureloom.operators.timeline import (
    add_cumulative_aggregates,
    aggregate_preceding_rows,
    assign_probes_to_slices,
    compute_timeline_slices,
)
from featureloom.sources.scratch import staged
from tests.builders import make_df_from_ddl

SKEWED_KEYS = ["hot"] * 6 + ["warm"] * 3 + ["a", "b", ""]


def generate_points(seed, count):
    rng = Random(seed)
    return [
        (n, rng.choice(SKEWED_KEYS), rng.choice([50, rng.randrange(-20, 120)]))
        for n in range(count)
    ]


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


def test_slice_size_is_bounded_with_skewed_timestamp(spark, tiny_slices):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, string(id % 999), 'hot') AS key",
        "if(id % 3 = 1, 777, id) AS _at",
    )
    slices = compute_timeline_slices(["key"], df)
    slice_sizes = (
        assign_probes_to_slices(df, slices).groupBy("key", "_slice").count().collect()
    )
    assert max(size for *_, size in slice_sizes) < 3 * 30_000 / slices.count
    assert {slice_id for key, slice_id, _ in slice_sizes if key != "hot"} == {0}


def test_uniformly_distributed_keys_are_not_sliced(spark, tiny_slices):
    assert (
        SliceBoundaries.measure(
            spark.range(20_000).selectExpr("id % 5000 AS key"), ["key"]
        ).cuts
        == ()
    )


def test_salted_lookup_join_splits_hot_key_and_preserves_rows(spark, tiny_slices):
    df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id % 50 WHEN 1 THEN 7 END AS key"
    )
    lookup_df = spark.range(25).selectExpr("id AS key", "id * 10 AS found")
    joined_df = salted_lookup_join(df, lookup_df, ["key"])
    assert sorted(joined_df.select("id", "found").collect()) == sorted(
        df.join(lookup_df, "key", "left").select("id", "found").collect()
    )
    assert (
        salted_lookup_join(df, lookup_df, ["key"], "anti").count()
        == df.join(lookup_df, "key", "anti").count()
    )
    assert len(SliceBoundaries.measure(df, ["key"]).cuts) == 2


def test_add_cumulative_aggregates(spark, either_way):
    changes = [(key, time, n % 7 - 3, n) for n, key, time in generate_points(1, 400)]
    probes = [
        *generate_points(2, 300),
        (300, None, 5),
        (301, "hot", None),
        (302, "unknown", 5),
        (303, "hot", 10**6),
    ]
    result_rows = add_cumulative_aggregates(
        make_df_from_ddl(spark, "id long, key string, _at long", probes),
        make_df_from_ddl(spark, "key string, _at long, total long, top long", changes),
        ["key"],
        {"total": F.sum, "top": F.max},
    ).collect()
    assert sorted(row.id for row in result_rows) == list(range(304))
    for _, key, time, total, maximum in result_rows:
        prior_changes = [
            change
            for change in changes
            if change[0] == key and time is not None and change[1] <= time
        ]
        assert total == (
            sum(change[2] for change in prior_changes) if prior_changes else None
        )
        assert maximum == max((change[3] for change in prior_changes), default=None)


def test_aggregate_preceding_rows(spark, either_way):
    rows = [(f"é{n}", key, time, 1) for n, key, time in generate_points(3, 400)]
    df = make_df_from_ddl(spark, "id string, key string, time long, earlier long", rows)
    result_rows = aggregate_preceding_rows(
        df, ["key"], [F.col("time"), F.col("id")], {"earlier": F.sum}
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        preceding_count = sum(
            key == row.key and (time, row_id) < (row.time, row.id)
            for row_id, key, time, _ in rows
        )
        assert row.earlier == (preceding_count or None)


@pytest.mark.parametrize("distinct_values", [3, 500])
def test_aggregate_open_spans(spark, either_way, distinct_values):
    rng = Random(4)
    amounts = [None, Decimal("-0.0000000001"), Decimal("123456789012345678901.25")]
    value_choices = [None, *map(str, range(distinct_values))]
    spans = [
        (
            key,
            time,
            time + 40,
            rng.choice(amounts),
            rng.choice(value_choices),
            rng.randint(1, 2),
            time,
        )
        for _, key, time in generate_points(5, 400)
    ]
    probes_df = make_df_from_ddl(
        spark,
        "id long, key string, _at long",
        [*generate_points(6, 300), (300, "new", 5), (301, "hot", 999)],
    )
    schema = "key string, start long, end long, cost decimal(38,10), value string, weight long, first long"
    result_df = aggregate_open_spans(
        probes_df,
        make_df_from_ddl(spark, schema, spans),
        ["cost"],
        compute_timeline_slices(["key"], probes_df),
    )
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == 302
    for row in rows:
        open_spans = [
            span
            for span in spans
            if span[0] == row["key"] and span[1] <= row["_at"] <= span[2]
        ]
        weights, first_seen = Counter(), {}
        for *_, value, weight, first_ts in open_spans:
            if value is not None:
                weights[value] += weight
                first_seen[value] = min(first_ts, first_seen.get(value, first_ts))
        mode = min(
            weights,
            key=lambda value: (-weights[value], first_seen[value], value),
            default=None,
        )
        assert Fraction(row["cost"]) == sum(
            Fraction(span[3] or 0) for span in open_spans
        )
        assert (row["mode"], row["mode_weight"]) == (mode, weights.get(mode))


def test_exact_quantiles(spark):
    rng = Random(7)
    groups = {
        "wide": [rng.randrange(-(10**12), 10**15) for _ in range(500)],
        "one bin": [10**15 + rng.randrange(50) for _ in range(200)],
        "ties": [0] * 99 + [1],
        "single": [-4],
    }
    quantiles = {"median": Fraction(1, 2), "p99": Fraction(99, 100), "top": Fraction(1)}
    df = make_df_from_ddl(
        spark,
        "name string, x long",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    actual = {
        name: quantile_values
        for name, *quantile_values in exact_quantiles(
            df, ["name"], "x", quantiles
        ).collect()
    }
    assert actual == {
        name: [sorted(xs)[math.ceil(q * len(xs)) - 1] for q in quantiles.values()]
        for name, xs in groups.items()
    }


def test_connected_components_on_chain_star_and_ring_graphs(spark, tiny_slices):
    chain = list(range(150))
    Random(8).shuffle(chain)
    star = [(1999, leaf) for leaf in range(1000, 1100)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    edges_df = make_df_from_ddl(
        spark, "a long, b long", [*pairwise(chain), *star, *ring]
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, node // 1000 * 1000)
        for node in [*range(1, 150), *range(1001, 1100), 1999, 2001, 2002]
    ]


@pytest.mark.parametrize("block_size", [100, 3])
def test_absorption_probabilities_solve_linear_system(spark, block_size):
    rng = np.random.default_rng(9)
    num_states, zero_win_states = 8, slice(6, 8)
    # The last two columns count direct transitions to the absorbing win and loss states.
    counts = rng.integers(0, 3, (num_states, num_states + 2)) * [
        9,
        9,
        9,
        1,
        1,
        1,
        1,
        1,
        9,
        9,
    ]
    counts[:, -1] += 20
    counts[zero_win_states, :6] = counts[zero_win_states, num_states] = 0
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    states = [
        (f"s{n}", num_states - n, *transition_matrix[n, num_states:])
        for n in range(num_states)
    ]
    transitions = [
        (f"s{src}", f"s{dst}", transition_matrix[src, dst])
        for src, dst in np.argwhere(counts[:, :num_states])
    ]
    result_df = compute_absorption_probabilities(
        make_df_from_ddl(
            spark, "state string, weight long, win double, loss double", states
        ),
        make_df_from_ddl(
            spark, "state string, target string, share double", transitions
        ),
        block_size,
    )
    probabilities = [probability for _, probability in sorted(result_df.collect())]
    assert probabilities == pytest.approx(
        np.linalg.solve(
            np.eye(num_states) - transition_matrix[:, :num_states],
            transition_matrix[:, num_states],
        ),
        rel=1e-5,
    )
    assert probabilities[zero_win_states] == [0.0, 0.0]


def test_slowly_absorbing_chain_converges_in_few_iterations(spark, monkeypatch):
    staged_calls = []

    def counting_staged(*args):
        staged_calls.append(1)
        assert len(staged_calls) < 25
        return staged(*args)

    monkeypatch.setattr(absorption, "staged", counting_staged)
    num_states = 60
    counts = np.random.default_rng(10).integers(1, 9, (num_states, num_states + 2)) * [
        *[50] * num_states,
        1,
        5,
    ]
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    states = [
        (f"s{n:02d}", 1, *transition_matrix[n, num_states:]) for n in range(num_states)
    ]
    transitions = [
        (f"s{src:02d}", f"s{dst:02d}", transition_matrix[src, dst])
        for src, dst in np.ndindex(num_states, num_states)
    ]
    result_df = compute_absorption_probabilities(
        make_df_from_ddl(
            spark, "state string, weight long, win double, loss double", states
        ),
        staged(
            make_df_from_ddl(
                spark, "state string, target string, share double", transitions
            )
        ),
        block_size=8,
    )
    expected = np.linalg.solve(
        np.eye(num_states) - transition_matrix[:, :num_states],
        transition_matrix[:, num_states],
    )
    assert [
        probability for _, probability in sorted(result_df.collect())
    ] == pytest.approx(expected, rel=1e-5)


def test_long_linear_chain_converges_in_few_iterations(spark, monkeypatch):
    staged_calls = []
    monkeypatch.setattr(
        absorption, "staged", lambda *args: staged_calls.append(1) or staged(*args)
    )
    state_names = [f"s{n:02d}" for n in range(40)]
    states = [(name, 1, 0.0, 0.1) for name in state_names[:-1]] + [
        (state_names[-1], 1, 1.0, 0.0)
    ]
    result_df = compute_absorption_probabilities(
        make_df_from_ddl(
            spark, "state string, weight long, win double, loss double", states
        ),
        make_df_from_ddl(
            spark,
            "state string, target string, share double",
            [(*pair, 0.9) for pair in pairwise(state_names)],
        ),
        block_size=2,
    )
    assert [
        probability for _, probability in sorted(result_df.collect())
    ] == pytest.approx(0.9 ** np.arange(40)[::-1])
    assert len(staged_calls) < 25
