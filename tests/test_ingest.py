"""Tests for message decoding and batch ingestion jobs. The malformed messages are synthetic test data."""

import json

import pytest

from featureloom.jobs import ingest, publishing
from featureloom.plans import messages
from featureloom.settings import Settings
from featureloom.sources.topics import FileTopic
from tests.builders import (
    ABSENT,
    NOON,
    app_event,
    noon_plus,
    make_event,
    make_input_df,
    make_message,
    payload,
)
from tests.comparison import assert_has_values, index_by_key, get_single_row, values


def make_messages_df(spark, *payloads_or_messages):
    rows = [
        row if isinstance(row, dict) else make_message(row)
        for row in payloads_or_messages
    ]
    return make_input_df(spark, "event_messages", rows)


def test_decode_reports_first_validation_error(spark):
    payloads_by_reason = {
        "json": [None, "", payload()[:40], payload() + " x", f"[{payload()}]", "null"],
        "event_id": [payload(event_id=7), payload(event_id=ABSENT, page=None), "{}"],
        "entity_id": [
            payload(entity_id=None),
            payload().replace("entity_id", "Entity_ID"),
        ],
        "event_type": [
            payload(event_type="Click"),
            payload(event_type=None),
            payload(event_type=["click"]),
        ],
        "event_ts": [payload(event_ts=1777032000), payload(event_ts="2026-04-24")],
        "schema_version": [payload(schema_version=None), payload(schema_version=1.0)],
        "metadata": [
            payload(metadata=ABSENT),
            payload(metadata="{}"),
            payload(metadata=[]),
        ],
        "session_id": [payload(session_id=ABSENT)],
        "page": [payload(page=True)],
        "product_id": [payload(product_id=1)],
        "category": [payload(category={})],
        "price": [payload(price="1.5"), payload(price=True)],
        "attributes": [
            payload(attributes=None),
            payload(attributes="{}"),
            payload(attributes=[]),
        ],
        None: [
            payload(
                event_id="", entity_id="", session_id="", page="", schema_version="9"
            )
        ],
    }
    expected = {
        value: reason
        for reason, payloads in payloads_by_reason.items()
        for value in payloads
    }
    decoded_df = messages.decode(make_messages_df(spark, *expected))
    assert dict(decoded_df.select("message_value", "reason").collect()) == expected


def test_decode_handles_defaults_unknown_fields_and_duplicate_keys(spark):
    sparse_payload = payload(
        event_id=1, schema_version=ABSENT, attributes=ABSENT, category=ABSENT, price=3
    )
    decoded_row = get_single_row(
        messages.decode(
            make_messages_df(
                spark, sparse_payload[:-1] + ', "sdk": {}, "event_id": "last"}'
            )
        )
    )
    assert_has_values(
        decoded_row, reason=None, event_id="last", event_ts=NOON, schema_version="1.0.0"
    )
    assert_has_values(decoded_row, category=None, price=3.0, attributes_json="{}")


def test_keeps_latest_message_regardless_of_ingestion_order(spark, stores):
    stores.events.seed(
        make_input_df(spark, "raw_events", [make_event(event_id="x", price=1.0)])
    )
    older_message = make_message(payload(event_id="x", price=2))
    newer_message = make_message(
        payload(
            event_id="x",
            event_ts=noon_plus(days=-3),
            entity_id="bob",
            category=None,
            price=3,
        )
    )
    invalid_message = make_message(payload(event_id="x", page=None))
    assert ingest.ingest(
        make_messages_df(spark, newer_message, invalid_message, invalid_message), stores
    ) == ingest.IngestCounts(accepted=1, invalid=2)
    stores.events.compact()
    ingest.ingest(make_messages_df(spark, older_message), stores)
    assert_has_values(
        get_single_row(stores.events.current()),
        entity_id="bob",
        event_ts=noon_plus(days=-3),
        category=None,
        price=3.0,
    )
    assert_has_values(
        get_single_row(stores.invalid.current()), **invalid_message, reason="page"
    )


def test_strict_ingestion_halts_partition_at_first_invalid_message(spark, stores):
    other_partition_message = make_message(
        payload(event_id="elsewhere"), partition_id=1
    )
    messages_df = make_messages_df(
        spark,
        payload(event_id="before"),
        "{",
        payload(event_id="after"),
        other_partition_message,
    )
    with pytest.raises(ingest.PartitionHaltedError):
        ingest.ingest_strictly(messages_df, stores.events, fail_on_halt=True)
    assert values(stores.events.current(), "event_id") == ["before", "elsewhere"]


def test_merge_is_idempotent(spark, stores):
    stores.events.seed(make_input_df(spark, "raw_events", [make_event(event_id="x")]))
    messages_df = make_messages_df(
        spark,
        payload(event_id="x", event_ts=noon_plus(days=1), price=2),
        payload(event_id="y"),
    )
    changes = values(
        ingest.merge_backlog(messages_df, stores), "action", "changed_columns"
    )
    assert changes == [("inserted", ""), ("replaced", "event_ts,price")]
    assert values(ingest.merge_backlog(messages_df, stores), "action") == [
        "unchanged",
        "unchanged",
    ]
    assert values(stores.events.stored(), "event_id") == ["x", "y"]
    stale_df = messages.decode(
        make_messages_df(
            spark, make_message(payload(event_id="x"), broker_ts=noon_plus(days=-1))
        )
    )
    assert values(
        messages.classify_upserts(stale_df, stores.events.current()), "action"
    ) == ["unchanged"]


def test_merge_moves_events_across_partitions_including_null_dates_and_duplicates(
    spark, stores
):
    duplicate_event = make_event(event_id="twice", event_ts=noon_plus(days=-2))
    other_event = make_event(event_id="other", event_ts=noon_plus(days=-2))
    stores.events.seed(
        make_input_df(
            spark,
            "raw_events",
            [
                duplicate_event,
                duplicate_event,
                other_event,
                make_event(event_id="", event_ts=None),
            ],
        )
    )
    assert ingest.merge_backlog(make_messages_df(spark), stores).isEmpty()
    older_message = make_message(payload(event_id="twice", event_ts=noon_plus(days=-7)))
    newer_message = make_message(payload(event_id="twice"))
    changes_df = ingest.merge_backlog(
        make_messages_df(
            spark,
            older_message,
            newer_message,
            newer_message,
            payload(event_id=""),
            None,
        ),
        stores,
    )
    assert values(changes_df, "event_id", "action") == [
        ("", "replaced"),
        ("twice", "replaced"),
        ("twice", "replaced"),
    ]
    stored_rows = values(stores.events.stored(), "event_id", "event_ts")
    assert stored_rows == [("", NOON), ("other", noon_plus(days=-2)), ("twice", NOON)]
    assert values(stores.invalid.current(), "reason") == ["json"]


@pytest.mark.parametrize("loser", ["outdated", "redelivered", "appended before"])
def test_merge_keeps_stored_row_over_stale_or_redelivered_message(spark, stores, loser):
    older_message = make_message(payload(event_id="x", event_ts=noon_plus(days=-1)))
    newer_message = make_message(payload(event_id="x"))
    ingest.ingest(make_messages_df(spark, newer_message), stores)
    stores.events.revise(stores.events.current().fillna({"price": 7.0}))
    stores.events.compact()
    if loser == "appended before":
        ingest.ingest(make_messages_df(spark, older_message), stores)
    conflicting_messages = {
        "outdated": [older_message],
        "redelivered": [newer_message],
    }.get(loser, [])
    ingest.merge_backlog(
        make_messages_df(spark, *conflicting_messages, payload(event_id="y")), stores
    )
    assert values(stores.events.stored(), "event_id", "event_ts", "price") == [
        ("x", NOON, 7.0),
        ("y", NOON, None),
    ]


def test_version_check_trims_configured_versions_but_not_event_versions(spark, stores):
    messages_df = make_messages_df(
        spark,
        *(payload(schema_version=v) for v in ["1.0.0", "1.1.0", "1.0.0 ", "", None]),
    )
    counts = ingest.ingest(
        messages_df, stores, gate=Settings(supported_versions=" 1.1.0,, 1.0.0 ")
    )
    assert counts == ingest.IngestCounts(accepted=2, unsupported=2, invalid=1)
    assert values(stores.events.current(), "schema_version") == ["1.0.0", "1.1.0"]
    assert values(stores.unsupported.current(), "reason") == ["unsupported_version"] * 2


def test_upgrade_replays_known_versions_and_holds_remaining_events(spark, stores):
    nested_attributes = {"device": {"kind": "tv", "build": 7}, "zoom": 2}
    stored_events = [
        make_event(event_id="blank", schema_version=None),
        make_event(
            event_id="literal",
            schema_version="2.0.0",
            attributes_json=repr(nested_attributes),
        ),
        make_event(
            event_id="unreadable", schema_version="2.0.0", attributes_json="{'cut"
        ),
    ]
    stores.events.seed(make_input_df(spark, "raw_events", stored_events))
    messages_df = make_messages_df(
        spark,
        payload(event_id="minor", schema_version="1.1.0"),
        payload(event_id="major", schema_version="2.0.0", attributes=nested_attributes),
        payload(
            event_id="clash",
            schema_version="2.0.0",
            attributes=nested_attributes | {"device_build": 1},
        ),
        payload(event_id="unknown", schema_version="10.0.0"),
        payload(event_id="resent", schema_version="1.1.0", price=1),
        payload(event_id="resent", price=2),
    )
    ingest.ingest(messages_df, stores, gate=Settings())

    outcomes = dict(values(ingest.upgrade_versions(stores), "event_id", "outcome"))
    held_outcomes = dict.fromkeys(["unreadable", "clash", "unknown"], "held")
    assert (
        outcomes
        == dict.fromkeys(["blank", "literal", "minor", "major"], "upgraded")
        | held_outcomes
    )
    assert stores.unsupported.current().count() == 2
    assert (
        dict(values(ingest.upgrade_versions(stores), "event_id", "outcome"))
        == held_outcomes
    )

    ingest.ingest(messages_df, stores)
    events_by_id = index_by_key(stores.events.current(), "event_id")
    for event_id in ["literal", "major"]:
        assert_has_values(
            events_by_id[event_id],
            schema_version="1.0.0",
            attributes_json='{"device":"tv","device_build":7,"zoom":2}',
        )
    assert events_by_id["resent"]["price"] == 2


def test_attribute_repair_converts_literals_and_reports_unparseable_values(
    spark, stores, folder
):
    raw_attributes = {
        "none": None,
        "empty": "",
        "json": '{"z": 1, "note": 5, "z": 2}',
        "literal": repr({"note": "it's None", "deep": {"b": None, "a": [True]}}),
        "list": "[]",
        "cut": "{'note': 'x",
    }
    stores.events.seed(
        make_input_df(
            spark,
            "raw_events",
            [
                make_event(event_id=k, attributes_json=v)
                for k, v in raw_attributes.items()
            ],
        )
    )
    report_df = ingest.repair_attributes(
        stores.events.current(), stores.events, folder / "unreadable"
    )
    repaired_attributes = {
        "json": '{"note":5,"z":2}',
        "literal": '{"deep":{"a":[true],"b":null},"note":"it\'s None"}',
    }
    assert {event_id: fields for event_id, *fields in report_df.collect()} == {
        "none": ["missing", None, None, None],
        "empty": ["missing", None, None, None],
        "json": ["json", repaired_attributes["json"], 2, None],
        "literal": ["literal", repaired_attributes["literal"], 2, "it's None"],
        "list": ["unreadable", None, None, None],
        "cut": ["unreadable", None, None, None],
    }
    stored_attributes = dict(
        values(stores.events.current(), "event_id", "attributes_json")
    )
    assert stored_attributes == raw_attributes | {
        "literal": repaired_attributes["literal"]
    }
    assert values(spark.read.parquet((folder / "unreadable").path), "event_id") == [
        "cut",
        "list",
    ]


def test_publish_appends_to_topic_and_overwrites_archive(spark, folder):
    topic = FileTopic(folder / "topic")
    batches = [
        [
            app_event(make_event(price=float("nan"), attributes_json="[]"))
            for _ in range(n)
        ]
        for n in (3, 2)
    ]
    for batch in batches:
        assert publishing.publish(
            make_input_df(spark, "app_events", batch[::-1]), topic, folder / "archive"
        ) == len(batch)
    assert publishing.read_archive(folder / "archive").count() == 2
    records = topic.records().orderBy("message_offset").collect()
    assert len({record.partition_id for record in records}) == 1
    published_payloads = [json.loads(record.message_value) for record in records]
    assert [value["event_id"] for value in published_payloads] == [
        row["event_id"] for batch in batches for row in batch
    ]
    assert_has_values(published_payloads[0]["metadata"], price=None, attributes={})
