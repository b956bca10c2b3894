"""Tests for downstream exports: message envelopes, the export bundle, warehouse tables and training files."""

import base64
import csv
import json
import math
from pathlib import Path

import pyarrow.parquet as pq

from featureloom.jobs import training, warehouse
from featureloom.queries.warehouse import message_envelopes
from featureloom.settings import Settings
from tests.builders import (
    NOON,
    app_event,
    noon_plus,
    make_event,
    make_input_df,
    read_table,
    make_snapshot,
)
from tests.comparison import assert_has_values, index_by_key, values


def read_lines(folder, pattern):
    return [
        line
        for file in sorted(Path(folder.path).glob(pattern))
        for line in file.read_text().splitlines()
    ]


def sorted_object(pairs):
    assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
    return dict(pairs)


def parse_json_object(text):
    try:
        parsed = json.loads(text or "")
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def test_envelopes_decode_to_source_events(spark, awkward_data):
    settings = Settings(cloud_project="shop", cloud_topic="clicks")
    envelopes = index_by_key(
        message_envelopes(spark, awkward_data, settings), "emit_seq"
    )
    events = read_table(awkward_data, "app_events")
    assert len(envelopes) == len(events)
    for event in events:
        envelope = envelopes[event.pop("emit_seq")]
        metadata = event["metadata"]
        assert_has_values(
            envelope,
            topic_path="projects/shop/topics/clicks",
            attr_category=metadata["category"],
        )
        assert_has_values(
            envelope, ordering_key=event["entity_id"], message_id=event["event_id"]
        )
        assert (
            base64.b64decode(envelope["data_base64"], validate=True).decode()
            == envelope["payload"]
        )

        payload = json.loads(envelope["payload"], object_pairs_hook=sorted_object)
        attributes = parse_json_object(metadata["attributes"])
        assert (
            json.loads(
                payload["metadata"].pop("attributes_json"),
                object_pairs_hook=sorted_object,
            )
            == attributes
        )
        price = metadata["price"] if math.isfinite(metadata["price"] or 0) else None
        assert payload == event | {
            "event_ts": event["event_ts"].isoformat(timespec="microseconds") + "Z",
            "metadata": metadata | {"attributes": attributes, "price": price},
        }


def test_export_bundle_overwrites_previous_export(spark, folder):
    for entity_ids in (["x", "y", "z"], ["bob", "ann"]):
        rows = [
            app_event(make_event(entity_id=entity_id, category=None))
            for entity_id in entity_ids * 3
        ]
        warehouse.export_bundle(make_input_df(spark, "app_events", rows), folder)
    summary = json.loads((folder / "summary.json").read_text())
    assert summary["row_counts"] == {
        "pubsub_messages": 6,
        "raw_event_rows": 6,
        "feature_snapshot_rows": 2,
    }
    assert all(Path(path).exists() for path in summary["paths"].values())
    snapshots = [
        json.loads(line) for line in read_lines(folder, "feature_snapshot_rows/*.json")
    ]
    assert [(row["entity_id"], row["dominant_category"]) for row in snapshots] == [
        ("ann", None),
        ("bob", None),
    ]
    ddl = (folder / "event_table.sql").read_text()
    assert "price FLOAT64" in ddl
    assert ddl.endswith(
        "PARTITION BY DATE(event_ts)\nCLUSTER BY entity_id, event_type;\n"
    )


def test_warehouse_load_is_clustered_and_overwrites_only_affected_partitions(
    spark, folder
):
    table_dir = folder / "table"
    rejects_dir = folder / "rejects"
    warehouse.load_events(
        make_input_df(
            spark, "raw_events", [make_event(), make_event("click", noon_plus(days=-1))]
        ),
        table_dir,
        rejects_dir,
    )
    cluster_keys = [
        (entity_id, event_type)
        for event_type in ("purchase", "click")
        for entity_id in ("bob", "", "ann")
    ]
    rows = [
        make_event(event_type, entity_id=entity_id)
        for entity_id, event_type in cluster_keys
    ] + [make_event("click", None, page=None)]
    report_df = warehouse.load_events(
        make_input_df(spark, "raw_events", rows), table_dir, rejects_dir
    )
    counts = values(report_df, "event_date", "loaded", "quarantined")
    assert counts == [("2026-04-23", 1, 0), ("2026-04-24", 6, 0), ("unknown", 0, 1)]
    assert values(spark.read.parquet(rejects_dir.path), "null_columns") == [
        ["event_ts", "page"]
    ]
    written_rows = pq.read_table(
        Path(table_dir.path, "event_date=2026-04-24")
    ).to_pylist()
    assert [(row["entity_id"], row["event_type"]) for row in written_rows] == sorted(
        cluster_keys
    )


def test_reload_clears_stale_partitions_and_keeps_rejects_for_other_dates(
    spark, folder
):
    def load(*rows):
        report_df = warehouse.load_events(
            make_input_df(spark, "raw_events", list(rows)),
            folder / "table",
            folder / "rejects",
        )
        return values(report_df, "event_date", "loaded", "quarantined")

    load(
        make_event("click", noon_plus(days=-2), page=None),
        make_event("click", noon_plus(days=-1), page=None),
        make_event(),
    )
    counts = load(make_event("click", noon_plus(days=-1)), make_event(page=None))
    assert counts == [("2026-04-22", 0, 1), ("2026-04-23", 1, 0), ("2026-04-24", 0, 1)]


def test_training_export_is_sorted_and_returns_summary(spark, folder):
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot(entity_id) for entity_id in ("cy", "ann", "bob", "ann")],
    )
    events_df = make_input_df(
        spark,
        "raw_events",
        [make_event("purchase", price=59.99), make_event("purchase", entity_id="new")],
    )
    output_dir = folder / "training"
    assert training.export_latest(history_df, events_df, output_dir) == training.Export(
        output_dir.path, 3, 1, 0.3333, NOON
    )
    written_rows = [
        (row["entity_id"], row["purchase_value_24h_label"])
        for row in csv.DictReader(read_lines(output_dir, "*.csv"))
    ]
    assert written_rows == [("ann", "59.99"), ("bob", "0.0"), ("cy", "0.0")]
