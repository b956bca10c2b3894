"""Tests for features, labels and the jobs that write them, using known expected values."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureloom.functions.times import DAY
from featureloom.jobs import materialize
from featureloom.plans import audit, backfill, features, journeys, training
from featureloom.queries.check_sql import load_check_sql
from featureloom.settings import Settings
from featureloom.sources.datasets import load
from tests.builders import (
    NOON,
    noon_plus,
    make_online_entry,
    make_event,
    make_input_df,
    read_table,
    make_snapshot,
)
from tests.comparison import (
    assert_has_values,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    get_single_row,
    values,
)


def compute_snapshots_by_entity(spark, *rows, **options):
    return index_by_key(
        features.entity_features(
            make_input_df(spark, "raw_events", list(rows)), **options
        ),
        "entity_id",
    )


def test_computes_features_for_short_visit(spark):
    snapshots = compute_snapshots_by_entity(
        spark,
        make_event("page_view", noon_plus(minutes=-40)),
        make_event("click", noon_plus(minutes=-35)),
        make_event("purchase", noon_plus(minutes=-20), session_id="s2", price=49.99),
        make_event("click", noon_plus(minutes=-5), session_id="s2"),
    )
    assert_has_values(
        snapshots["ann"],
        as_of_ts=noon_plus(minutes=-5),
        clicks_1h=2,
        sessions_24h=2,
        purchase_value_24h=49.99,
    )
    assert_has_values(
        snapshots["ann"],
        click_to_impression_ratio_24h=2.0,
        dominant_category="audio",
        feature_version="v1",
    )


def test_window_bounds_are_inclusive_and_share_as_of_timestamp(spark):
    boundaries = [
        noon_plus(hours=-1),
        noon_plus(hours=-1, microseconds=-1),
        noon_plus(hours=-24),
        noon_plus(hours=-24, microseconds=-1),
    ]
    snapshots = compute_snapshots_by_entity(
        spark,
        *(make_event("click", ts, session_id=str(ts)) for ts in boundaries),
        make_event("click", noon_plus(hours=-25), entity_id="idle"),
        make_event("click", NOON, entity_id=None),
        make_event("click", None, entity_id="untimed"),
    )
    assert set(snapshots) == {"ann", "idle"}
    assert_has_values(snapshots["ann"], as_of_ts=NOON, clicks_1h=1, sessions_24h=3)
    assert_has_values(
        snapshots["idle"],
        last_active_ts=noon_plus(hours=-25),
        sessions_24h=0,
        dominant_category=None,
    )


def test_handles_blank_values_ties_and_ratios(spark):
    snapshots = compute_snapshots_by_entity(
        spark,
        *(
            make_event(entity_id="sessions", session_id=session_id)
            for session_id in ["s1", "s1", "", None]
        ),
        *(
            make_event(entity_id="blank", category=category)
            for category in ["", "", "books"]
        ),
        *(
            make_event("click", noon_plus(minutes=n), entity_id="tie", category=c)
            for n, c in enumerate(["home", "books", None])
        ),
        *(
            make_event(entity_id="same instant", category=category)
            for category in ["😀", "ｚ"]
        ),
        *(
            make_event(event_type, entity_id="ratio")
            for event_type in ["click"] + ["page_view"] * 32
        ),
    )
    assert_has_values(
        snapshots["sessions"], sessions_24h=2, click_to_impression_ratio_24h=0.0
    )
    assert_has_values(
        snapshots["blank"], dominant_category="", dominant_category_share=0.6667
    )
    assert_has_values(
        snapshots["tie"], dominant_category="home", dominant_category_share=0.5
    )
    assert_has_values(snapshots["same instant"], dominant_category="ｚ")
    assert_has_values(snapshots["ratio"], click_to_impression_ratio_24h=0.0312)


def test_explicit_as_of_excludes_later_events(spark):
    later_ts = noon_plus(microseconds=1)
    snapshots = compute_snapshots_by_entity(
        spark,
        make_event(),
        make_event("click", later_ts),
        make_event("click", later_ts, entity_id="bob"),
        as_of=NOON,
    )
    assert set(snapshots) == {"ann"}
    assert_has_values(snapshots["ann"], clicks_1h=1, last_active_ts=NOON)


def test_lifetime_labels_have_no_time_limit_and_sum_every_price(spark):
    events_df = make_input_df(
        spark,
        "raw_events",
        [
            make_event("purchase", noon_plus(days=-3), price=10.0),
            make_event("click", price=5.0),
        ],
    )
    assert_has_values(
        get_single_row(training.compute_lifetime_labels(events_df)),
        purchased_24h=1,
        purchase_value_24h_label=15.0,
    )


def test_forward_label_window_excludes_start_and_includes_end(spark):
    prices = {
        NOON: 1.0,
        noon_plus(microseconds=1): 2.0,
        noon_plus(hours=24): 4.0,
        noon_plus(hours=24, microseconds=1): 8.0,
    }
    events_df = make_input_df(
        spark,
        "raw_events",
        [make_event("purchase", ts, price=price) for ts, price in prices.items()],
    )
    labelled_df = training.with_forward_labels(
        make_input_df(spark, "feature_snapshots", [make_snapshot()]),
        events_df,
        "as_of_ts",
    )
    assert_has_values(
        get_single_row(labelled_df),
        purchases=2,
        purchase_value_next_24h=6.0,
        first_purchase_ts=noon_plus(microseconds=1),
    )


def test_materialize_is_idempotent_and_includes_late_events(spark, stores):
    rows = [
        make_event("page_view", noon_plus(minutes=-30)),
        make_event("click", noon_plus(minutes=-10)),
    ]
    assert materialize.materialize(stores.events.current(), stores.history) == 0
    for late_rows in ([], [], [make_event("click", noon_plus(minutes=-20))]):
        assert (
            materialize.materialize(
                make_input_df(spark, "raw_events", rows + late_rows), stores.history
            )
            == 1
        )
    assert_has_values(get_single_row(stores.history.stored()), clicks_1h=2)


def test_rerun_recovers_from_failure_between_offline_and_online_writes(
    spark, stores, monkeypatch
):
    events_df = make_input_df(spark, "raw_events", [make_event()])
    settings = Settings(key_prefix="shop:")
    stores.online.overwrite(
        make_input_df(
            spark, "online_features", [make_online_entry(value="another tenant's")]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stores.online, "upsert", None)
        materialize.materialize(events_df, stores.history, stores.online, settings)
    assert stores.history.stored().count() == 1
    materialize.materialize(events_df, stores.history, stores.online, settings)
    assert stores.history.stored().count() == 1
    assert values(stores.online.current(), "store_key") == ["features:ann", "shop:ann"]
    assert materialize.repair_online(
        stores.history.stored(), stores.online, settings
    ).isEmpty()


def test_backfill_overwrites_only_its_date_partitions(spark, stores):
    stores.history.append(
        make_input_df(
            spark,
            "feature_snapshots",
            [make_snapshot("old"), make_snapshot("kept", noon_plus(days=-9))],
        )
    )
    events_df = make_input_df(
        spark, "raw_events", [make_event("click", noon_plus(days=-2)), make_event()]
    )
    for _ in range(2):
        materialize.backfill_history(events_df, stores.history, DAY, idle=True)
    assert values(stores.history.stored(), "entity_id") == ["ann", "ann", "kept"]


@pytest.mark.parametrize(
    ("minutes", "idle"), [(150, True), (45, False), (720, False), (2880, True)]
)
def test_grid_snapshots_match_sql_for_any_interval(spark, awkward_data, minutes, idle):
    sql = f"""
        WITH event_rows AS (FROM raw_events), probes AS (
            SELECT entity_id, unnest((
                SELECT generate_series(
                    time_bucket(to_minutes({minutes}), min(event_ts), TIMESTAMP '1970-01-01'),
                    max(event_ts),
                    to_minutes({minutes})
                ) FROM raw_events
            )) AS as_of_ts
            FROM (SELECT DISTINCT entity_id FROM raw_events)
        )
        FROM ({load_check_sql("snapshots_at_probes")})
        WHERE {idle} OR last_active_ts >= as_of_ts - INTERVAL 24 HOUR
    """
    grid_df = backfill.compute_grid_snapshots(
        load(spark, awkward_data, "raw_events"), timedelta(minutes=minutes), idle=idle
    )
    assert_matches_sql(grid_df, sql, awkward_data)


def test_schedule_resumes_from_first_incomplete_date(
    spark, awkward_data, stores, folder
):
    events_df = load(spark, awkward_data, "raw_events")
    run_log = materialize.RunLog(folder / "runs")
    planned_runs = backfill.plan_daily_runs(events_df)
    initial_runs = materialize.run_schedule(
        events_df, stores.history, run_log, before=planned_runs[4].run_date
    )
    remaining_runs = materialize.run_schedule(events_df, stores.history, run_log)
    assert (initial_runs, remaining_runs) == (planned_runs[:4], planned_runs[4:])
    assert materialize.run_schedule(events_df, stores.history, run_log) == []
    assert_matches_sql(
        run_log.label(stores.history.current()),
        load_check_sql("scheduled_materialize"),
        awkward_data,
    )


def test_audits_match_sql_without_hot_entities(spark, awkward_data):
    history_df = load(spark, awkward_data, "feature_snapshots")
    events_df = load(spark, awkward_data, "raw_events")
    assert_matches_sql(
        audit.audit_runs(history_df, events_df),
        load_check_sql("backfill_validation"),
        awkward_data,
    )
    repaired_df = audit.recompute_snapshots(
        audit.find_snapshots_with_late_events(history_df, events_df), events_df
    )
    assert_matches_sql(
        repaired_df, load_check_sql("repair_late_snapshots"), awkward_data
    )


def test_repair_replaces_only_snapshots_affected_by_late_events(spark, stores):
    unaffected_snapshots = [make_snapshot("bob"), make_snapshot(feature_version="v2")]
    stores.history.append(
        make_input_df(
            spark, "feature_snapshots", [make_snapshot(), *unaffected_snapshots]
        )
    )
    late_event = make_event(
        "click", noon_plus(minutes=-5), ingested_at=noon_plus(hours=1)
    )
    events_df = make_input_df(
        spark, "raw_events", [late_event, make_event(entity_id="bob")]
    )
    assert_has_values(
        get_single_row(materialize.repair_late_snapshots(events_df, stores.history)),
        late_events=1,
        changed=True,
    )
    stored_rows = values(
        stores.history.stored(), "entity_id", "feature_version", "clicks_1h"
    )
    assert stored_rows == [("ann", "v1", 1), ("ann", "v2", 2), ("bob", "v1", 2)]


def reference_page_transitions(events):
    sessions = defaultdict(list)
    for row in events:
        if all(
            row[column] for column in ("event_ts", "entity_id", "session_id", "page")
        ):
            sessions[row["entity_id"], row["session_id"]].append(row)
    transitions = defaultdict(Counter)
    for session_events in sessions.values():
        session_events.sort(key=lambda row: (row["event_ts"], row["event_id"]))
        path = [
            True if row["event_type"] == "purchase" else row["page"]
            for row in session_events
        ] + [False]
        for page, target in zip(path, path[1:]):
            if page is True:
                break
            transitions[page][target] += 1
    return transitions


@pytest.mark.parametrize("data", ["awkward_data", "small_data"])
def test_page_purchase_probability_matches_direct_linear_solve(
    request, spark, tiny_slices, data
):
    data_dir = request.getfixturevalue(data)
    transitions = reference_page_transitions(read_table(data_dir, "raw_events"))
    transition_matrix = np.array(
        [
            [counts[target] / counts.total() for target in [*transitions, True]]
            for counts in transitions.values()
        ]
    )
    probabilities = np.linalg.solve(
        np.eye(len(transitions)) - transition_matrix[:, :-1], transition_matrix[:, -1]
    )
    columns = ["page", "moves", "direct_purchases", "exits", "purchase_chance"]
    expected = [
        dict(
            zip(
                columns,
                [page, counts.total(), counts[True], counts[False], probability],
            )
        )
        for (page, counts), probability in zip(
            transitions.items(), probabilities.tolist()
        )
    ]
    assert_same_rows(
        journeys.compute_page_purchase_probability(load(spark, data_dir, "raw_events")),
        expected,
    )


def test_custom_features_support_any_key_value_and_window(spark):
    rows = [
        make_event("click", noon_plus(days=-6), price=2.0),
        make_event("click", noon_plus(days=-8), price=9.0),
        make_event(entity_id="bob"),
    ]
    rows += [
        make_event("click", noon_plus(days=-30), page="/old"),
        make_event("click", noon_plus(days=1), page="/later"),
        make_event(page=None),
    ]
    definitions = {
        "top_price_7d": features.Feature(F.max, F.col("price"), timedelta(days=7)),
        "visitors_24h": features.Feature(F.count_distinct, F.col("entity_id")),
    }
    features_df = features.compute_custom_features(
        make_input_df(spark, "raw_events", rows), "page", definitions, as_of=NOON
    )
    assert values(features_df, "page", *definitions) == [
        ("/item", 2.0, 1),
        ("/old", 0.0, 0),
    ]
