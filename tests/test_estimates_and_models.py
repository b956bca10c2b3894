"""Tests comparing sketches with exact counts, and models with baselines on held-out snapshots."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from featureloom.models import purchases, segments
from featureloom.plans import sketches
from featureloom.queries import features, quality, streams, training
from featureloom.schemas import NUMERIC_FEATURE_COLUMNS
from featureloom.sources.datasets import load
from tests.builders import (
    noon_plus,
    make_event,
    make_input_df,
    read_table,
    make_snapshot,
)
from tests.comparison import index_by_key, records, run_reference_sql, values


def test_entity_coverage_is_within_tolerance_at_high_cardinality(spark):
    events_df = spark.range(200_000).selectExpr(
        "string(id % 40000 + id DIV 40000 * 10000) AS entity_id",
        "to_timestamp_ntz(DATE '2025-09-01' + array(0, 1, 6, 7, 20)[int(id DIV 40000)]) AS event_ts",
    )
    actual = (
        sketches.estimate_entity_coverage(events_df).orderBy("event_date").toPandas()
    )
    assert list(actual.events) == [40_000] * 5
    assert list(actual.entities_1d) == pytest.approx([40_000] * 5, rel=0.03)
    assert list(actual.entities_7d) == pytest.approx(
        [40_000, 50_000, 60_000, 60_000, 40_000], rel=0.03
    )
    assert list(actual.entities_to_date) == pytest.approx(
        [40_000, 50_000, 60_000, 70_000, 80_000], rel=0.03
    )


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_session_estimates_are_within_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    actual = index_by_key(features.approx_sessions(spark, data_dir), "entity_id")
    exact = {
        (row["entity_id"], row["window_hours"]): row
        for row in run_reference_sql("windowed_counts", data_dir)
    }
    assert set(actual) == {entity_id for entity_id, _ in exact}
    for entity_id, row in actual.items():
        assert row["events_7d"] == exact[entity_id, 168]["events"]
        assert row["sessions_24h"] == pytest.approx(
            exact[entity_id, 24]["sessions"], rel=0.02
        )
        assert row["sessions_7d"] == pytest.approx(
            exact[entity_id, 168]["sessions"], rel=0.02
        )


def test_feature_quantiles_are_observed_values_within_rank_error(spark, medium_data):
    groups = defaultdict(list)
    for row in run_reference_sql("compact_snapshots", medium_data):
        for feature in NUMERIC_FEATURE_COLUMNS:
            groups[row["as_of_ts"], row["feature_version"], feature].append(
                row[feature]
            )
    actual = records(quality.approx_feature_quantiles(spark, medium_data))
    assert len(actual) == len(groups)
    for row in actual:
        group = np.array(
            groups[row["as_of_ts"], row["feature_version"], row["feature"]]
        )
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(group),
            min(group),
            max(group),
        )
        for name, q in sketches.QUANTILES.items():
            assert row[name] in group
            assert sum(group < row[name]) <= (q + 0.001) * len(group) + 1
            assert sum(group <= row[name]) >= (q - 0.001) * len(group) - 1


def test_hot_entity_estimates_are_within_tolerance(spark, medium_data):
    counts = Counter(row["entity_id"] for row in read_table(medium_data, "raw_events"))
    del counts[None]
    actual = index_by_key(streams.approx_hot_entities(spark, medium_data), "entity_id")
    assert {
        entity_id
        for entity_id, count in counts.items()
        if count >= 0.005 * counts.total()
    } <= set(actual)
    for entity_id, row in actual.items():
        assert row["total_events"] == counts.total()
        assert counts[entity_id] >= 0.004 * counts.total()
        assert row["estimated_events"] == pytest.approx(
            counts[entity_id], abs=0.0005 * counts.total()
        )


def get_holdout_labels(data_dir, label_col):
    max_event_ts = max(
        row["event_ts"] for row in read_table(data_dir, "raw_events") if row["event_ts"]
    )
    labels = {
        (row["entity_id"], row["as_of_ts"]): row[label_col]
        for row in run_reference_sql("forward_labels", data_dir)
    }
    return {
        (row["entity_id"], row["as_of_ts"]): labels[row["entity_id"], row["as_of_ts"]]
        for row in run_reference_sql("compact_snapshots", data_dir)
        if row["feature_version"] == "v1"
        and timedelta(hours=24) <= max_event_ts - row["as_of_ts"] <= timedelta(hours=96)
    }


def extract_labels(rows):
    return {(row["entity_id"], row["as_of_ts"]): row["label"] for row in rows}


@pytest.fixture
def history_and_events(spark, medium_data):
    return load(spark, medium_data, "feature_snapshots"), load(
        spark, medium_data, "raw_events"
    )


def test_propensity_model_meets_baselines(history_and_events, medium_data, folder):
    evaluation = purchases.train_propensity(*history_and_events, folder)
    rows = records(evaluation.predictions)
    metrics = json.loads((folder / "quality.json").read_text())
    assert extract_labels(rows) == get_holdout_labels(medium_data, "purchased_next_24h")
    positive_scores, negative_scores = (
        np.array([row["score"] for row in rows if row["label"] == label])
        for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert metrics["roc_auc"] == pytest.approx(auc, abs=0.005)
    assert auc >= metrics["roc_auc_of_sessions_alone"] - 0.03
    assert (
        metrics["mean_squared_error"] < metrics["mean_squared_error_of_training_mean"]
    )
    assert PipelineModel.load((folder / "model").path).stages


def test_spend_model_has_top_decile_lift_and_beats_baseline(
    history_and_events, medium_data, folder
):
    evaluation = purchases.train_spend(*history_and_events, folder)
    rows = sorted(records(evaluation.predictions), key=lambda row: -row["prediction"])
    assert extract_labels(rows) == get_holdout_labels(
        medium_data, "purchase_value_next_24h"
    )
    spend = np.array([row["label"] for row in rows])
    assert spend[: len(spend) // 10].mean() >= 1.5 * spend.mean()
    assert (
        evaluation.quality["mean_squared_error"]
        < evaluation.quality["mean_squared_error_of_training_mean"]
    )


@pytest.mark.parametrize("train", [purchases.train_propensity, purchases.train_spend])
def test_models_handle_empty_training_set_and_invalid_feature_values(
    spark, folder, train
):
    invalid_snapshot = make_snapshot(
        clicks_1h=-5,
        purchase_value_24h=float("nan"),
        click_to_impression_ratio_24h=float("inf"),
    )
    history_df = make_input_df(spark, "feature_snapshots", [invalid_snapshot])
    events_df = make_input_df(
        spark, "raw_events", [make_event("click", noon_plus(days=2))]
    )
    (row,) = train(history_df, events_df, folder).predictions.collect()
    assert np.isfinite(row[-1])


def test_online_and_offline_scores_match_for_identical_features(spark, medium_data):
    scores = index_by_key(training.batch_scoring(spark, medium_data), "entity_id")
    online = {
        row["entity_id"]: row for row in run_reference_sql("online_read", medium_data)
    }
    offline = {
        row["entity_id"]: row
        for row in run_reference_sql("latest_snapshots", medium_data)
    }
    assert set(scores) == set(online)
    scores_by_features = defaultdict(set)
    scores_by_activity = defaultdict(list)
    for entity_id, row in scores.items():
        assert (row["online_score"] is not None) == (
            online[entity_id]["status"] == "ok"
        )
        assert (row["offline_score"] is not None) == (entity_id in offline)
        for store, score in [
            (online, row["online_score"]),
            (offline, row["offline_score"]),
        ]:
            if score is not None:
                scores_by_features[
                    tuple(store[entity_id][name] for name in NUMERIC_FEATURE_COLUMNS)
                ].add(score)
                scores_by_activity[store[entity_id]["sessions_24h"] > 0].append(score)
    assert all(
        len(distinct_scores) == 1 for distinct_scores in scores_by_features.values()
    )
    assert (
        1 > np.mean(scores_by_activity[True]) > np.mean(scores_by_activity[False]) > 0
    )


def test_segment_clustering_converges(spark, medium_data, folder):
    actual = index_by_key(
        segments.segment_entities(
            load(spark, medium_data, "feature_snapshots"), folder
        ),
        "entity_id",
    )
    latest_snapshots = run_reference_sql("latest_snapshots", medium_data)
    points = np.log1p(
        np.array(
            [
                [row[name] for name in NUMERIC_FEATURE_COLUMNS]
                for row in latest_snapshots
            ]
        ).clip(0)
    )
    assignments = np.array(
        [actual[row["entity_id"]]["segment"] for row in latest_snapshots]
    )
    centroids = np.array(
        [points[assignments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert [
        actual[row["entity_id"]]["distance"] for row in latest_snapshots
    ] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.98
    baseline_clusters = [points[points[:, 2] == 0], points[points[:, 2] > 0]]
    assert (assigned_distances**2).sum() <= sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in baseline_clusters
    )
    assert dict(
        values(spark.read.parquet(folder.path), "segment", "entities")
    ) == Counter(assignments)


def test_one_segment_per_distinct_point_when_fewer_points_than_clusters(spark, folder):
    spend_by_entity = {"a": 0.0, "b": -1.0, "c": float("nan"), "d": 5.0}
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot(k, purchase_value_24h=v) for k, v in spend_by_entity.items()],
    )
    actual_df = segments.segment_entities(history_df, folder)
    assert values(actual_df, "entity_id", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
        ("d", 1),
    ]
