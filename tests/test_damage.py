"""Tests for unreadable stores and lossless handling of edge-case JSON."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from featureloom import commands
from featureloom.jobs import ingest, publishing
from featureloom.jobs.damage import FeatureStores
from featureloom.plans import app_events, messages, warehouse
from featureloom.queries import serving
from featureloom.queries.check_sql import load_check_sql
from featureloom.settings import DEFAULT_SETTINGS
from tests.builders import (
    app_event,
    make_online_entry,
    make_event,
    make_input_df,
    make_snapshot,
    write_tables,
)
from tests.comparison import (
    assert_has_values,
    assert_matches_sql,
    index_by_key,
    get_single_row,
    values,
)

# Synthetic JSON with numbers that fit neither a double nor a decimal, plus a string that resembles one.
EDGE_CASE_JSON = r'{"z": [1e400, -2.50E-400], "n" : 123456789012345678901234567890123456789012, "s": "a\":1e400,", "k": 7}'


def parse_json_exact(text):
    return json.loads(text, parse_float=Decimal)


def corrupt_files(table, pattern):
    for file in Path(table.location.path).rglob(pattern):
        file.write_text("made up for the test: not what this file should hold")


def test_lookups_and_reports_handle_corrupt_stores(spark, folder, stores):
    stores.history.append(make_input_df(spark, "feature_snapshots", [make_snapshot()]))
    stores.online.upsert(make_input_df(spark, "online_features", [make_online_entry()]))
    corrupt_files(stores.online, "*.parquet")
    assert (
        get_single_row(commands.get_features("ann", stores, DEFAULT_SETTINGS))["source"]
        == "offline"
    )
    reconciliation = get_single_row(
        commands.report(stores, folder / "report", DEFAULT_SETTINGS)
    )["reconciliation"]
    assert_has_values(
        reconciliation,
        status="skipped",
        reason="unable to read online feature store",
        checked_entities=0,
    )
    assert "online" in reconciliation["cause"]

    corrupt_files(stores.history, "_manifest.json")
    assert (
        get_single_row(commands.get_features("ann", stores, DEFAULT_SETTINGS))["source"]
        == "failed"
    )
    reconciliation = get_single_row(
        commands.report(stores, folder / "report", DEFAULT_SETTINGS)
    )["reconciliation"]
    assert_has_values(
        reconciliation, status="unavailable", reason="offline feature store not ready"
    )


def test_errors_unrelated_to_stores_propagate(spark, stores):
    with pytest.raises(Exception, match="no_such_requests"):
        FeatureStores.of(stores).run(lambda *_: spark.table("no_such_requests"))


def test_lookup_falls_back_to_offline_when_online_table_is_invalid_parquet(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        feature_snapshots=[make_snapshot()],
        lookup_requests=[{"request_id": 1, "entity_id": "ann"}],
    )
    (tmp_path / "online_features.parquet").write_text(
        "made up for the test: not Parquet"
    )
    assert values(serving.feature_lookup(spark, data_dir), "source") == ["offline"]


def test_store_outage_drill_matches_sql(spark, awkward_data):
    drill_df = serving.store_outage_drill(spark, awkward_data)
    assert_matches_sql(
        drill_df.withColumn("cause", F.isnotnull("cause")),
        load_check_sql("outage_scenarios"),
        awkward_data,
    )


def test_out_of_range_numbers_round_trip_through_all_export_formats(spark, folder):
    events_df = make_input_df(
        spark, "app_events", [app_event(make_event(attributes_json=EDGE_CASE_JSON))]
    )
    publishing.write_archive(events_df, folder / "archive")
    decoded_df = messages.decode(
        app_events.to_messages(app_events.to_documents(events_df))
    )
    for df in (
        publishing.read_archive(folder / "archive"),
        warehouse.to_event_rows(events_df),
        decoded_df,
    ):
        assert list(
            parse_json_exact(get_single_row(df)["attributes_json"]).items()
        ) == sorted(parse_json_exact(EDGE_CASE_JSON).items())
    metadata = parse_json_exact(
        get_single_row(warehouse.flatten_envelopes(warehouse.to_envelopes(events_df)))[
            "payload"
        ]
    )["metadata"]
    assert (
        metadata["attributes"]
        == parse_json_exact(metadata["attributes_json"])
        == parse_json_exact(EDGE_CASE_JSON)
    )


def test_repair_preserves_numeric_precision_and_leaves_valid_json_unchanged(
    spark, folder, stores
):
    texts_by_form = {
        "json": EDGE_CASE_JSON,
        "literal": repr({"n": 10**41 + 1}),
        "unreadable": '{"n": 01e400}',
    }
    events_df = make_input_df(
        spark,
        "raw_events",
        [
            make_event(event_id=form, attributes_json=text)
            for form, text in texts_by_form.items()
        ],
    )
    report = index_by_key(
        ingest.repair_attributes(events_df, stores.events, folder / "unreadable"),
        "event_id",
    )
    assert all(row["form"] == form for form, row in report.items())
    assert parse_json_exact(report["json"]["repaired_json"]) == parse_json_exact(
        EDGE_CASE_JSON
    )
    stored_attributes = dict(
        values(stores.events.current(), "event_id", "attributes_json")
    )
    assert stored_attributes == texts_by_form | {"literal": f'{{"n":{10**41 + 1}}}'}
