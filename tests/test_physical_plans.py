"""Test physical plan properties that cannot be verified from query results on small datasets."""

import re

import pytest

from featureloom.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, awkward_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "entity_features",
        "validation_summary",
        "training_serving_skew",
        "forward_labels",
        "decode_events",
    ],
)
def test_plan_has_no_cartesian_join_or_python_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan_of(name)
    )


def test_entity_features_prunes_columns_and_pushes_down_time_filter(plan_of):
    plan = plan_of("entity_features")
    assert "ReadSchema: struct<entity_id:string,event_ts:timestamp_ntz>" in plan
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(event_ts", plan)
    assert "attributes_json" not in plan


def test_latest_snapshots_applies_partial_window_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("latest_snapshots"))


def test_entity_snapshot_pushes_down_filter_without_shuffle(plan_of):
    plan = plan_of("entity_snapshot")
    assert "EqualTo(entity_id,guest)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["reconciliation_diffs", "message_envelopes"])
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_decode_events_reparses_json_only_for_edge_case_numbers(plan_of):
    plan = plan_of("decode_events")
    conditional_parses = re.findall(
        r"WHEN RLIKE\(message_value#\d+, \S+\[eE]\)\) THEN (?:(?! END).)*parseJson",
        plan,
    )
    assert (plan.count("parseJson"), len(conditional_parses)) == (2, 1)


def test_hot_keys_are_split_in_windows_and_joins(plan_of, tiny_slices):
    assert re.search(
        r"hashpartitioning\(entity_id#\d+, _slice#", plan_of("point_in_time_features")
    )
    assert "_salt" in plan_of("entity_freshness")
