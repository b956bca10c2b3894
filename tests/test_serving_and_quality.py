"""Test lookups, reconciliation and health checks against known results. Corrupt values are synthetic."""

import json
from pathlib import Path

import pytest

from featureloom.jobs import materialize, reports
from featureloom.jobs.damage import FeatureStores
from featureloom.plans import quality, serving
from featureloom.settings import Settings
from tests.builders import (
    ABSENT,
    NOON,
    noon_plus,
    make_online_entry,
    make_event,
    make_input_df,
    make_snapshot,
)
from tests.comparison import assert_has_values, index_by_key, get_single_row, values


def make_feature_stores(spark, snapshots, entries):
    """Build feature stores from the given rows. Pass None to simulate an unreadable store."""

    def make_loader(table_name, rows):
        return lambda: (
            spark.table("no_such_store")
            if rows is None
            else make_input_df(spark, table_name, rows)
        )

    return FeatureStores(
        spark,
        make_loader("feature_snapshots", snapshots),
        make_loader("online_features", entries),
    )


def make_requests_df(spark, *entity_ids):
    return make_input_df(
        spark,
        "lookup_requests",
        [{"request_id": n, "entity_id": e} for n, e in enumerate(entity_ids)],
    )


def test_online_values_decode_strictly(spark):
    corrupt_cases = {
        "numeric text": {"clicks_1h": "2"},
        "fraction": {"sessions_24h": 1.5},
        "too large": {"sessions_24h": 2**63},
        "null version": {"feature_version": None},
        "null share": {"dominant_category_share": None},
        "numeric category": {"dominant_category": 1},
        "no entity": {"entity_id": ABSENT},
        "bare date": {"as_of_ts": "2026-04-24"},
    }
    omitted_fields = dict.fromkeys(
        ["feature_version", "dominant_category", "dominant_category_share"], ABSENT
    )
    valid_entry = make_online_entry(
        "ok",
        **omitted_fields,
        entity_id="other",
        clicks_1h=3.0,
        as_of_ts="2026-04-24T14:00:00+02:00",
        x=1,
    )
    online_df = make_input_df(
        spark,
        "online_features",
        [
            valid_entry,
            *(
                make_online_entry(name, **overrides)
                for name, overrides in corrupt_cases.items()
            ),
        ],
    )
    rows_by_entity = index_by_key(
        serving.read_online(
            make_requests_df(spark, "ok", "ok", "OK", None, *corrupt_cases), online_df
        ),
        "entity_id",
    )
    statuses = {name: row["status"] for name, row in rows_by_entity.items()}
    assert statuses == {"ok": "ok", "OK": "missing"} | dict.fromkeys(
        corrupt_cases, "corrupt"
    )
    assert_has_values(
        rows_by_entity["ok"],
        as_of_ts=NOON,
        clicks_1h=3,
        feature_version="v1",
        dominant_category_share=0.0,
    )


def test_lookups_prefer_stale_online_value_and_never_mix_sources(spark):
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot("stale"), make_snapshot("corrupt"), make_snapshot("absent")],
    )
    entries = [
        make_online_entry("stale", as_of_ts=noon_plus(days=-1), dominant_category=None),
        make_online_entry("corrupt", value="{"),
    ]
    served_df = serving.resolve_served_features(
        history_df, make_input_df(spark, "online_features", entries)
    )
    responses_df = serving.answer(
        make_requests_df(spark, "stale", "corrupt", "absent", "unknown", None),
        served_df,
    )
    assert values(responses_df, "request_id", "source", "dominant_category") == [
        (0, "online", None),
        (1, "offline", "audio"),
        (2, "offline", "audio"),
        (3, "missing", None),
        (4, "missing", None),
    ]


def test_repair_online_skips_up_to_date_entries(spark, stores):
    healthy_entries = [
        make_online_entry("newer", as_of_ts=noon_plus(hours=1), clicks_1h=9),
        make_online_entry("same", purchase_value_24h=10.004),
    ]
    broken_entries = [
        make_online_entry("corrupt", value=""),
        make_online_entry("stale", as_of_ts=noon_plus(hours=-1)),
        make_online_entry("drifted", clicks_1h=9),
    ]
    stores.online.overwrite(
        make_input_df(spark, "online_features", healthy_entries + broken_entries)
    )
    reasons = ["corrupt", "drifted", "missing", "stale"]
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot(name) for name in [*reasons, "newer", "same"]],
    )
    assert values(
        materialize.repair_online(history_df, stores.online), "entity_id", "reason"
    ) == [*zip(reasons, reasons)]
    assert materialize.repair_online(history_df, stores.online).isEmpty()
    entries_by_key = index_by_key(stores.online.current(), "store_key")
    assert [
        entries_by_key[row["store_key"]] for row in healthy_entries
    ] == healthy_entries


@pytest.mark.parametrize(
    ("snapshots", "entries", "status"),
    [
        ([make_snapshot(), make_snapshot("bob")], [make_online_entry()], "ok"),
        ([make_snapshot()], [make_online_entry(dominant_category=None)], "mismatch"),
        ([make_snapshot()], [make_online_entry("bob")], "skipped"),
        ([make_snapshot()], None, "skipped"),
        ([], [make_online_entry()], "empty"),
        (None, [make_online_entry()], "unavailable"),
    ],
)
def test_reconciliation_status(spark, snapshots, entries, status):
    assert (
        get_single_row(
            reports.reconcile(make_feature_stores(spark, snapshots, entries))
        )["status"]
        == status
    )


def test_freshness_thresholds_are_inclusive(spark):
    lags = {"ok": 299.999, "warning": 300, "error": 1800}
    rows = [
        make_event("click", noon_plus(seconds=lag), entity_id=name)
        for name, lag in (lags | {"unavailable": 0}).items()
    ]
    history_df = make_input_df(
        spark, "feature_snapshots", [make_snapshot(name) for name in lags]
    )
    freshness_df = quality.entity_freshness(
        make_input_df(spark, "raw_events", rows), history_df
    )
    assert all(
        name == status for name, status in values(freshness_df, "entity_id", "status")
    )
    custom_settings = Settings(warning_lag_seconds=60, error_lag_seconds=1801)
    summary = get_single_row(
        quality.check_freshness(
            make_input_df(spark, "raw_events", rows), history_df, custom_settings
        )
    )
    assert_has_values(
        summary, status="warning", lag_seconds=1800.0, error_lag_seconds=1801
    )


def test_validation_counts(spark):
    rows = [
        *[make_event(event_id="thrice", session_id="a")] * 3,
        make_event(session_id="b", product_id=None),
        make_event(session_id="b", product_id=""),
        *(
            make_event(session_id=f"page {page!r}", page=page)
            for page in [None, "", " "]
        ),
        *(
            make_event(session_id=f"v{version}", schema_version=version)
            for version in ["", "2.0.0", "10.0.0"]
        ),
    ]
    events_df = make_input_df(spark, "raw_events", rows)
    summary = get_single_row(quality.validation_summary(events_df))
    assert_has_values(
        summary,
        status="warning",
        duplicate_event_id_count=2,
        potential_duplicate_event_count=3,
    )
    assert_has_values(
        summary, null_page_count=2, unsupported_schema_versions=["10.0.0", "2.0.0"]
    )
    compatibility = get_single_row(
        quality.schema_compatibility(
            events_df, Settings(supported_versions="1.0.0, 2.0.0,10.0.0")
        )
    )
    assert_has_values(
        compatibility,
        status="ok",
        compatible_event_count=10,
        incompatible_event_count=0,
    )


def test_quality_report_writes_single_json_record_without_online_store(spark, folder):
    events_df = make_input_df(
        spark,
        "raw_events",
        [make_event(), make_event("purchase", noon_plus(minutes=5))],
    )
    stores = make_feature_stores(
        spark, [make_snapshot(as_of_ts=noon_plus(hours=-1)), make_snapshot()], None
    )
    reports.write_quality_report(events_df, stores, folder / "report")
    (line,) = [
        line
        for file in Path(folder.path).glob("report/*.json")
        for line in file.read_text().splitlines()
    ]
    report = json.loads(line)
    assert {name: section.get("status") for name, section in report.items()} == {
        "raw_events": None,
        "features": None,
        "validations": "ok",
        "schema_compatibility": "ok",
        "freshness": "warning",
        "reconciliation": "skipped",
    }
    assert_has_values(
        report["features"],
        total_feature_snapshots=2,
        distinct_entities=1,
        latest_snapshot_entities=1,
    )
