"""End-to-end CLI tests, from event ingestion to recovery."""

import json

import pyarrow.parquet as pq
import pytest

from featureloom.cli import build_parser, main
from featureloom.queries.catalog import QUERIES
from tests.builders import (
    app_event,
    make_arrow_table,
    noon_plus,
    make_event,
    make_snapshot,
    write_tables,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def cli(spark, capsys):
    def run(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command.split(), *flags])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_every_query_has_a_command():
    parser = build_parser()
    assert all(
        parser.parse_args(["query", name, "--data=x"]).function is QUERIES[name]
        for name in QUERIES
    )


def test_end_to_end_ingestion_lookup_and_recovery(cli, tmp_path):
    event_rows = [
        make_event(),
        make_event("purchase", noon_plus(days=-2), price=5.0),
        make_event(entity_id="bob"),
        make_event(page=None),
    ]
    request_rows = [{"request_id": 1, "entity_id": "bob"}]
    write_tables(
        tmp_path,
        app_events=list(map(app_event, event_rows)),
        lookup_requests=request_rows,
    )
    topic = tmp_path / "topic"
    stores = tmp_path / "stores"

    counts = cli(
        "chain",
        events=tmp_path / "app_events.parquet",
        topic=topic,
        stores=stores,
        key_prefix="f:",
    )
    assert counts == [{"published": 4, "consumed": 4, "materialized": 2}]
    assert cli("consume", topic=topic, stores=stores) == [
        {"accepted": 0, "unsupported": 0, "invalid": 0}
    ]
    (report,) = cli(
        "report", stores=stores, output=tmp_path / "report", key_prefix="f:"
    )
    assert report["reconciliation"]["status"] == "ok"
    (features,) = cli("get-features", entity="ann", stores=stores, key_prefix="f:")
    assert (features["source"], features["clicks_1h"]) == ("online", 1)
    lookup_counts = cli(
        "lookup",
        requests=tmp_path / "lookup_requests.parquet",
        stores=stores,
        output=tmp_path / "out",
    )
    assert lookup_counts == [{"source": "offline", "count": 1}]

    with pytest.raises(ValueError, match="in use"):
        cli("rebuild", topic=topic, stores=stores)
    (export,) = cli("rebuild", topic=topic, stores=tmp_path / "rebuilt")
    assert (export["rows"], export["label_rate"]) == (2, 0.5)


def test_query_command_accepts_parameters(cli, tmp_path):
    data_dir = write_tables(
        tmp_path, feature_snapshots=[make_snapshot("ann"), make_snapshot("bob")]
    )
    assert (
        cli(
            "query entity_snapshot",
            data=data_dir,
            entity_id="bob",
            output=tmp_path / "out",
        )[0]["rows"]
        == 1
    )


def test_backfill_does_not_modify_served_history(cli, tmp_path, stores):
    served_snapshots = [
        make_snapshot(as_of_ts=noon_plus(hours=-3)),
        make_snapshot(as_of_ts=noon_plus(hours=-12), feature_version="v2"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_events=[make_event("click", noon_plus(days=-2)), make_event()],
        feature_snapshots=served_snapshots,
    )
    cli("import-tables", data=data_dir, stores=stores.root.path)
    assert (
        cli("backfill", stores=stores.root.path)[0]["snapshots"]
        == stores.backfills.stored().count()
        == 2
    )
    assert_same_rows(stores.history.stored().drop("as_of_date"), served_snapshots)


@pytest.mark.parametrize(
    ("command", "table", "row", "printed"),
    [
        ("roll-features", "raw_events", make_event(), {"entities": 1}),
        ("total-days", "raw_events", make_event(), {"entity_days": 1}),
        ("roll-categories", "raw_events", make_event(), {"windows": 4}),
    ],
)
def test_streaming_commands_use_configured_checkpoint_location(
    cli, tmp_path, command, table, row, printed
):
    pq.write_to_dataset(make_arrow_table(table, [row]), tmp_path / "feed")
    assert cli(
        command,
        feed=tmp_path / "feed",
        output=tmp_path / "out",
        checkpoint=tmp_path / "kept",
    ) == [printed]
    assert (tmp_path / "kept" / "commits" / "0").exists()
