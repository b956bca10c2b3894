"""Check queries with no SQL equivalent on full tables, using Python reference implementations and invariants."""

import ast
import json
from collections import Counter, defaultdict
from operator import itemgetter

from featureloom.queries import ingest, quality, streams
from featureloom.schemas import RECORD_KEY
from tests.builders import read_table
from tests.comparison import assert_same_rows, index_by_key, records, run_reference_sql


def reference_parse_attributes(text):
    for format_name, parse in [("json", json.loads), ("literal", ast.literal_eval)]:
        try:
            if isinstance(parsed := parse(text), dict):
                return format_name, parsed
        except (ValueError, SyntaxError):
            continue
    return "unreadable", None


def test_attribute_repair_preserves_content(spark, small_data):
    actual = index_by_key(
        ingest.repair_stored_attributes(spark, small_data), "event_id"
    )
    expected = {}
    for row in read_table(small_data, "raw_events"):
        text = row["attributes_json"]
        expected[row["event_id"]] = (
            reference_parse_attributes(text) if text else ("missing", None)
        )
    assert {
        event_id: (row["form"], json.loads(row["repaired_json"] or "null"))
        for event_id, row in actual.items()
    } == expected


def test_unsupported_events_are_upgraded_or_held_and_otherwise_unchanged(
    spark, awkward_data
):
    results_by_id = index_by_key(
        ingest.upgrade_event_versions(spark, awkward_data), "event_id"
    )
    unsupported_events = [
        row
        for row in run_reference_sql("consume_events", awkward_data)
        if row["schema_version"] != "1.0.0"
    ]
    assert set(results_by_id) == {row["event_id"] for row in unsupported_events}
    for before in unsupported_events:
        after = results_by_id[before["event_id"]]
        assert after["from_version"] == before["schema_version"]
        assert (after["schema_version"] == "1.0.0") == (after["outcome"] == "upgraded")
        unchanged_columns = set(before) - (
            {"schema_version", "attributes_json"}
            if after["outcome"] == "upgraded"
            else set()
        )
        assert_same_rows(
            [{column: after[column] for column in unchanged_columns}],
            [{column: before[column] for column in unchanged_columns}],
        )


def test_reconciliation_alerts_only_for_entities_without_updates(spark, awkward_data):
    gaps = records(streams.stream_reconciliation(spark, awkward_data))
    mismatches = [
        row
        for row in run_reference_sql("store_pairs", awkward_data)
        if row["outcome"] != "match"
    ]
    assert sorted(map(itemgetter("entity_id", "gap"), gaps)) == sorted(
        map(itemgetter("entity_id", "outcome"), mismatches)
    )
    assert all(
        row["resolved"] and row["open_seconds"] < 60 for row in gaps if not row["alert"]
    )
    alerts = [row for row in gaps if row["alert"]]
    assert all(row["open_seconds"] >= 300 for row in alerts)
    assert [(row["entity_id"], row["gap"], row["resolved"]) for row in alerts] == [
        ("gone", "missing", False)
    ]


def test_entity_coverage_is_exact_for_small_sets_with_blank_ids(spark, awkward_data):
    entities_by_date = defaultdict(set)
    for row in read_table(awkward_data, "raw_events"):
        if row["entity_id"] is not None and row["event_ts"]:
            entities_by_date[row["event_ts"].date()].add(row["entity_id"])
    coverage_by_date = index_by_key(
        quality.approx_entity_coverage(spark, awkward_data), "event_date"
    )
    assert set(coverage_by_date) == set(entities_by_date)
    for event_date, row in coverage_by_date.items():
        for column, window_days in {
            "entities_1d": 1,
            "entities_7d": 7,
            "entities_to_date": 1000,
        }.items():
            assert row[column] == len(
                set().union(
                    *(
                        entities_by_date[d]
                        for d in entities_by_date
                        if 0 <= (event_date - d).days < window_days
                    )
                )
            )


def test_consumes_each_record_exactly_once_with_expected_run_sizes(spark, small_data):
    ledger = sorted(
        records(ingest.consume_in_runs(spark, small_data)), key=itemgetter(*RECORD_KEY)
    )
    get_record_key = itemgetter(*RECORD_KEY)
    assert list(map(get_record_key, ledger)) == sorted(
        set(map(get_record_key, read_table(small_data, "event_messages")))
    )
    half_count = len(ledger) // 2
    assert Counter(row["run_number"] for row in ledger) == {
        1: 10,
        2: half_count,
        3: len(ledger) - half_count - 10,
    }
    assert ledger == sorted(ledger, key=itemgetter("partition_id", "run_number"))
    valid_ids_by_key = {
        get_record_key(row): row["event_id"]
        for row in run_reference_sql("decode_events", small_data)
    }
    stored_keys = set(
        map(get_record_key, run_reference_sql("consume_resume", small_data))
    )
    for row in ledger:
        expected_outcome = (
            "stored"
            if get_record_key(row) in stored_keys
            else (
                "replaced" if get_record_key(row) in valid_ids_by_key else "quarantined"
            )
        )
        assert (row["event_id"], row["outcome"]) == (
            valid_ids_by_key.get(get_record_key(row)),
            expected_outcome,
        )
