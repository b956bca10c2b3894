"""Check sums of prices of any magnitude against exact rational arithmetic."""

import math
from fractions import Fraction

import pytest

from featureloom.plans.features import entity_features
from featureloom.plans.point_in_time import features_at_each_event
from featureloom.plans.training import compute_lifetime_labels, compute_snapshot_labels
from tests.builders import NOON, noon_plus, make_event, make_input_df, make_snapshot
from tests.comparison import values

PRICES = {
    "large": [1e26],
    "just above a tie": [0.00500000000001],
    "just below a tie": [0.00499999999999],
    "many large": [9e25] * 120,
    "huge": [1.5e308, 0.25],
    "huge refund": [1e300, 19.99, -1e300],
    "tie from both signs": [5.0, -0.005],
    "negative tie": [-5.0, 0.015],
    "tipped by dust": [0.005, 1e-300],
    "cents beside billions": [123456789012.125, 0.01],
    "no amounts": [math.nan, math.inf, -math.inf, None, 0.0, 1.115],
}


def reference_rounded_total(prices, *, ties_to_even):
    cents = 100 * sum(
        Fraction(repr(price))
        for price in prices
        if price is not None and math.isfinite(price)
    )
    rounded_cents = (
        round(cents)
        if ties_to_even
        else math.floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)
    )
    return float(Fraction(rounded_cents, 100))


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        make_event("purchase", entity_id=entity_id, price=price)
        for entity_id, prices in PRICES.items()
        for price in prices
    ]
    return make_input_df(spark, "raw_events", rows)


@pytest.mark.parametrize("plan", [entity_features, features_at_each_event])
def test_features_round_exact_sum_once(purchases, plan):
    actual = dict(values(plan(purchases), "entity_id", "purchase_value_24h"))
    assert actual == {
        entity_id: reference_rounded_total(prices, ties_to_even=True)
        for entity_id, prices in PRICES.items()
    }


def test_labels_round_exact_sum_once(spark, purchases):
    expected = {
        entity_id: reference_rounded_total(prices, ties_to_even=False)
        for entity_id, prices in PRICES.items()
    }
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot(entity_id, noon_plus(hours=-1)) for entity_id in PRICES],
    )
    assert (
        dict(
            values(
                compute_lifetime_labels(purchases),
                "entity_id",
                "purchase_value_24h_label",
            )
        )
        == expected
    )
    assert (
        dict(
            values(
                compute_snapshot_labels(history_df, purchases),
                "entity_id",
                "purchase_value_next_24h",
            )
        )
        == expected
    )


def test_rolling_sum_keeps_precision_after_large_price_leaves_window(spark):
    prices = {
        NOON: 1e300,
        noon_plus(hours=20): 1e40,
        noon_plus(hours=30): 0.25,
        noon_plus(hours=50): 0.5,
    }
    events_df = make_input_df(
        spark,
        "raw_events",
        [make_event("purchase", ts, price=price) for ts, price in prices.items()],
    )
    actual = sorted(
        values(features_at_each_event(events_df), "event_ts", "purchase_value_24h")
    )
    assert [value for _, value in actual] == [1e300, 1e300, 1e40, 0.75]
