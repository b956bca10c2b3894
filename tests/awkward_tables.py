"""Small synthetic input tables with a high density of edge cases.

Timestamps fall on the hour or one microsecond either side, so window boundaries and ties are common.
One hot entity has a third of the rows, many with the same timestamp. The dates span the start of
daylight saving time in the test session's time zone.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.builders import (
    ABSENT,
    app_event,
    make_online_entry,
    make_event,
    make_message,
    payload,
    make_snapshot,
)

_START_TS = datetime(2025, 9, 25)
_BURST_TS = _START_TS + timedelta(days=2)
_ENTITY_IDS = ["guest"] * 5 + [
    "ann",
    "Ann",
    "ann ",
    "",
    'a,"b"',
    "features:x",
    "zoë",
    "#1",
    "two\nlines",
    "😀",
]
_EVENT_TYPES = [
    "page_view",
    "page_view",
    "click",
    "click",
    "add_to_cart",
    "purchase",
    "purchase",
    "Click",
]
_CATEGORIES = [None, "", "audio", "Audio", "手芸", "😀", "ｚ"]
_PRICES = [None, 0.0, 0.005, 0.015, 1.1, 19.99, -2.675, 1e9, float("nan"), float("inf")]
_SCHEMA_VERSIONS = ["1.0.0"] * 6 + ["", "1.0.0 ", "2.0.0", "10.0.0"]
_ATTRIBUTES = [
    "{}",
    '{"region":"n","device":"tv"}',
    '{"device":"TV","z":{"b":1,"a":[null]}}',
    '{"device":{}}',
]


def _random_timestamp(rng: Random) -> datetime:
    day_offset = rng.choice([-15, -14, 0, 1, 2, 3, 3, 4])
    return _START_TS + timedelta(
        days=day_offset, hours=rng.randrange(5), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _random_event(rng: Random) -> dict:
    return make_event(
        rng.choice(_EVENT_TYPES),
        _random_timestamp(rng),
        entity_id=rng.choice(_ENTITY_IDS),
        schema_version=rng.choice(_SCHEMA_VERSIONS),
        session_id=rng.choice([None, "", *(f"s{n}" for n in range(12))]),
        page=rng.choice([None, "", " ", "/", "/", "/item", "/item", "/pay"]),
        product_id=rng.choice([None, "", "sku-1", "sku-2"]),
        category=rng.choice(_CATEGORIES),
        price=rng.choice(_PRICES),
        attributes_json=rng.choice(
            [*_ATTRIBUTES, None, "", "[]", '{"cut', "{'old': None}"]
        ),
    )


def _generate_stored_events(rng: Random) -> list[dict]:
    rows = [_random_event(rng) for _ in range(300)]
    rows += [
        _random_event(rng) | {"entity_id": "guest", "event_ts": _BURST_TS}
        for _ in range(150)
    ]
    rows.append(make_event(entity_id="idle", event_ts=_START_TS - timedelta(days=16)))
    for row in rows:
        row["ingested_at"] = row["event_ts"] + timedelta(
            seconds=rng.choice([-5, 0, 0.5, 300, 1800, 86400])
        )
        if rng.random() < 0.15:
            row[
                rng.choice(["entity_id", "event_type", "event_ts", "schema_version"])
            ] = None
    return [
        *rows,
        make_event(
            entity_id=None,
            event_ts=_START_TS + timedelta(days=4, hours=4, microseconds=1),
        ),
    ]


def _generate_messages(rng: Random, stored_events: list[dict]) -> list[dict]:
    event_ids = (
        [row["event_id"] for row in stored_events[:20]]
        + [f"new{n}" for n in range(60)]
        + [""]
    )
    rows = []
    for _ in range(150):
        fields = _random_event(rng) | {
            "event_id": rng.choice(event_ids),
            "price": rng.choice([None, ABSENT, 3, 0.015]),
            "attributes": json.loads(rng.choice(_ATTRIBUTES)),
        }
        value = payload(**fields)
        value = rng.choice([value] * 12 + [None, value[:30], f"[{value}]", value + "}"])
        partition = rng.randrange(4)
        key = rng.choice([None, *_ENTITY_IDS]) if partition else None
        broker_ts = fields["event_ts"] + timedelta(seconds=rng.choice([0, 1799, 1800]))
        rows.append(
            make_message(
                value, partition_id=partition, broker_ts=broker_ts, message_key=key
            )
        )
    rows.append(
        make_message(payload(event_ts=_BURST_TS), partition_id=9, broker_ts=_BURST_TS)
    )
    return rows + rows[:5] + rows[-1:] * 70


def _snapshots(rng: Random) -> list[dict]:
    snapshot_times = [
        _START_TS + timedelta(days=day_offset, hours=2)
        for day_offset in (-20, 0, 1, 2, 3, 4)
    ]
    rows = []
    for _ in range(150):
        as_of_ts = rng.choice(snapshot_times)
        overrides = {
            "feature_version": rng.choice(["v1", "v1", "v2"]),
            "last_active_ts": as_of_ts - timedelta(hours=rng.randrange(2)),
            "clicks_1h": rng.choice([0, 2, 2, 2]),
            "purchase_value_24h": rng.choice([10.0, 10.0, 10.005, 10.015]),
            "dominant_category": rng.choice(["audio", "audio", None, ""]),
        }
        rows.append(
            make_snapshot(
                rng.choice([*_ENTITY_IDS[:-1], "gone"]), as_of_ts, **overrides
            )
        )
    return rows


def _generate_online_entries(snapshots: list[dict]) -> list[dict]:
    latest = {
        row["entity_id"]: row | {"write_seq": ABSENT}
        for row in sorted(snapshots, key=lambda r: r["as_of_ts"])
    }
    return [
        make_online_entry("guest", **latest["guest"]),
        make_online_entry(
            "ann", **latest["ann"] | {"clicks_1h": 99, "dominant_category": "other"}
        ),
        make_online_entry(
            "Ann",
            **latest["Ann"]
            | {"as_of_ts": "2025-01-01T00:00:00+02:00", "dominant_category": ABSENT},
        ),
        make_online_entry(
            "", **latest[""] | {"as_of_ts": "2026-01-01T00:00:00Z", "sessions_24h": 7.0}
        ),
        make_online_entry(
            "features:x", **latest["features:x"] | {"dominant_category_share": 1.00001}
        ),
        make_online_entry("zoë", value='{"entity_id":'),
        make_online_entry("#1", clicks_1h="2"),
        make_online_entry("online only"),
        {
            "store_key": "Features:ann ",
            "store_value": make_online_entry()["store_value"],
        },
    ]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    stored_events = _generate_stored_events(rng)
    snapshots = _snapshots(rng)
    requests = [
        (rng.choice([*_ENTITY_IDS, None, "new"]), _random_timestamp(rng))
        for _ in range(120)
    ]
    requests += [("guest", _BURST_TS)] * 60 + [("guest", None)] * 30
    emitted_events = [
        _random_event(rng) | {"event_id": f"app{rng.randrange(90)}"} for _ in range(120)
    ]
    generic_events = [
        {
            "event_id": n // 2,
            "ts": rng.choice([_random_timestamp(rng)] * 9 + [None]),
            "user_id": rng.choice([1, 2, 3, None]),
            "event_type": rng.choice(
                ["view", "page_view", "click", "purchase", "", None]
            ),
            "value": rng.choice(_PRICES),
        }
        for n in range(200)
    ]
    return {
        "raw_events": stored_events,
        "event_messages": _generate_messages(rng, stored_events),
        "app_events": [app_event(row) for row in emitted_events + emitted_events[:10]],
        "feature_snapshots": snapshots,
        "online_features": _generate_online_entries(snapshots),
        "lookup_requests": [
            {"request_id": n, "entity_id": entity_id, "request_ts": request_ts}
            for n, (entity_id, request_ts) in enumerate(requests)
        ],
        "events": generic_events,
    }
