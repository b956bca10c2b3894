"""Test streaming jobs with restarts, batch replays and out-of-order data."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featureloom.jobs.ingest import IngestCounts
from featureloom.operators.rows import cached
from featureloom.plans import serving
from featureloom.session import configured
from featureloom.sources.datasets import TABLE_SCHEMAS
from featureloom.sources.files import Location
from featureloom.sources.replay import (
    MAX_BATCH_ROWS_KEY,
    append_in_order,
    read_file_stream,
    replay_as_stream,
)
from featureloom.sources.table import Table
from featureloom.sources.topics import FileTopic
from featureloom.streaming import aggregates, consumer, requests
from featureloom.streaming.feature_service import (
    INBOX_SCHEMA,
    INBOX_ORDER,
    FeatureService,
    build_inbox_rows,
)
from featureloom.streaming.gap_alerts import monitor_gaps
from featureloom.streaming.hot_entities import track_hot_entities
from featureloom.streaming.ledger import (
    ConsumptionLedger,
    read_record_keys,
    consume_new_records,
)
from featureloom.streaming.rolling_features import (
    RollingState,
    maintain_rolling_features,
)
from featureloom.streaming.runner import StreamRun
from featureloom.streaming.topic_quality import monitor_topic
from tests.builders import (
    NOON,
    make_arrow_table,
    noon_plus,
    make_online_entry,
    make_event,
    make_input_df,
    make_message,
    payload,
    make_snapshot,
    make_df_from_ddl,
)
from tests.comparison import assert_has_values, index_by_key, get_single_row, values


class MicroBatchSource:
    """File-based streaming source for an input table. Each ``deliver`` call adds one micro-batch."""

    def __init__(self, folder, table_name):
        self.table = table_name
        self.path = Path(folder.path, f"{table_name}-feed")
        self.path.mkdir()
        reader = folder.spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self.path))

    def deliver(self, *rows):
        file = self.path / f"{len(list(self.path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, list(rows)), file)
        os.utime(file, (0, 1_000_000 + int(file.stem)))


@pytest.fixture
def run(folder):
    return StreamRun(folder / "checkpoint")


def simulate_crash_before_commit(run):
    """Delete the latest checkpoint commit, as if the last batch had been processed but not yet committed."""
    commits_dir = Path(run.checkpoint.path, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_replay_emits_all_rows_in_ordered_batches(spark, run):
    batches = []
    df = spark.range(300).selectExpr("(id * 7) % 300 AS n")
    run.for_each_batch(
        replay_as_stream(df, "n"),
        lambda batch_df, _: batches.append(sorted(values(batch_df, "n"))),
    )
    assert len(batches) == 3
    assert sum(batches, []) == list(range(300))


@pytest.mark.parametrize("files", [1, 40])
def test_batches_are_bounded_and_ordered_regardless_of_file_count(
    spark, folder, run, files
):
    table_path, batches = (folder / "table").path, []
    spark.range(0, 600, numPartitions=files).selectExpr(
        "(id * 7) % 600 AS n"
    ).write.parquet(table_path)
    with configured(spark, {MAX_BATCH_ROWS_KEY: "100"}):
        stream_df = replay_as_stream(spark.read.parquet(table_path), "n")
    run.for_each_batch(
        stream_df, lambda batch_df, _: batches.append(sorted(values(batch_df, "n")))
    )
    assert batches == [list(range(start, start + 100)) for start in range(0, 600, 100)]


def test_consumer_resumes_from_checkpoint_and_is_idempotent_on_replay(
    folder, stores, run
):
    feed = MicroBatchSource(folder, "event_messages")
    older = make_message(payload(event_id="x", price=1))
    newer = make_message(payload(event_id="x", price=2))
    feed.deliver(newer, make_message("{ made up for the test"))
    assert consumer.consume(feed.stream, stores, run) == IngestCounts(1, 0, 1)
    assert values(stores.events.current(), "event_id") == ["x"]

    simulate_crash_before_commit(run)
    feed.deliver(older, make_message(payload(event_id="y")))
    consumer.consume(feed.stream, stores, run)
    assert consumer.consume(feed.stream, stores, run) == IngestCounts()
    assert values(stores.events.current(), "event_id", "price") == [
        ("x", 2.0),
        ("y", None),
    ]
    assert (stores.events.stored().count(), stores.invalid.stored().count()) == (3, 1)


def test_runs_respect_record_limit_and_failed_run_commits_nothing(
    spark, folder, stores, run
):
    feed = MicroBatchSource(folder, "event_messages")
    topic = FileTopic(Location(spark, str(feed.path)))
    backlog = [
        make_message(payload() if n % 7 else None, partition_id=n % 3)
        for n in range(40)
    ]
    feed.deliver(*reversed(backlog[:30]), *backlog[:5])
    with pytest.raises(Exception, match="ZeroDivisionError"):
        consume_new_records(topic, run, lambda *_: 1 / 0, limit=5)
    assert (
        consume_new_records(topic, run, consumer.EventBatchWriter(stores), limit=10)
        == 10
    )
    assert stores.events.stored().count() + stores.invalid.stored().count() == 10
    assert consume_new_records(topic, run, consumer.EventBatchWriter(stores)) == 20

    simulate_crash_before_commit(run)
    feed.deliver(*backlog[25:])
    assert [
        consume_new_records(topic, run, consumer.EventBatchWriter(stores), limit)
        for limit in (99, None)
    ] == [10, 0]
    assert stores.events.stored().count() + stores.invalid.stored().count() == 40
    ledger_entries = sorted(
        values(
            ConsumptionLedger(run.checkpoint).stored(), "message_offset", "run_number"
        )
    )
    assert [run_number for _, run_number in ledger_entries] == [1] * 10 + [2] * 20 + [
        3
    ] * 10


def with_read_counter(df, column, read_counter):
    """Wrap the string ``column`` in a UDF that increments ``read_counter`` each time a row's value is evaluated."""
    return df.withColumn(
        column,
        F.udf(lambda value: read_counter.add(1) or value, "string", useArrow=False)(
            column
        ),
    )


class InstrumentedTopic:
    """Topic backed by a ``MicroBatchSource`` that counts streamed records and backlog reads."""

    def __init__(self, spark, feed):
        self.topic = FileTopic(Location(spark, str(feed.path)), files_per_batch=1)
        self.delivered = spark.sparkContext.accumulator(0)
        self.backlog_reads = 0

    def records(self):
        self.backlog_reads += 1
        return self.topic.records()

    def stream(self):
        return with_read_counter(self.topic.stream(), "message_key", self.delivered)


def test_limited_runs_reuse_cached_keys_and_read_each_record_once(spark, folder, run):
    feed = MicroBatchSource(folder, "event_messages")
    for _ in range(3):
        feed.deliver(*(make_message(payload(), partition_id=n % 2) for n in range(4)))
    topic = InstrumentedTopic(spark, feed)
    assert (
        consume_new_records(topic, run, lambda *_: None, limit=3)
        == topic.delivered.value
        == 3
    )
    with cached(read_record_keys(topic)) as keys_df:
        assert [
            consume_new_records(topic, run, lambda *_: None, limit, keys_df)
            for limit in (1, 0, 4)
        ] == [1, 0, 4]
    assert (topic.delivered.value, topic.backlog_reads) == (8, 2)


@pytest.mark.parametrize("is_noted", [True, False])
def test_late_duplicate_and_null_records_are_consumed_once_after_crash(
    spark, folder, run, is_noted
):
    feed = MicroBatchSource(folder, "event_messages")
    ledger = ConsumptionLedger(run.checkpoint)
    topic = FileTopic(Location(spark, str(feed.path)), files_per_batch=1)
    messages = [
        make_message(payload() if n % 3 else None, message_offset=n, message_key=None)
        for n in range(8)
    ]
    feed.deliver(messages[2], messages[6])
    feed.deliver(messages[1], messages[2], messages[3], messages[3], messages[5])
    with pytest.raises(Exception, match="ZeroDivisionError"):
        consume_new_records(topic, run, lambda _, batch_id: 1 / (1 - batch_id.number))
    if not is_noted:
        manifest = ledger.location / ledger.version() / "_manifest.json"
        manifest.write_text(
            json.dumps(json.loads(manifest.read_text()) | {"notes": {"run": 1}})
        )
    assert consume_new_records(topic, run, lambda *_: None, limit=2) == 2

    feed.deliver()
    feed.deliver(*messages)
    assert consume_new_records(topic, run, lambda *_: None) == 4
    ledger_entries = sorted(values(ledger.stored(), "message_offset", "run_number"))
    assert ledger_entries == list(enumerate([3, 2, 1, 2, 3, 3, 1, 3]))


def test_offsets_are_unique_across_publishes(spark, folder):
    topic = FileTopic(folder / "topic")
    for value in ("first", "second"):
        topic.publish(
            make_df_from_ddl(
                spark,
                "emit_seq long, message_key string, message_value string",
                [(7, "k", value), (-3, "k", value)],
            ),
        )
    records = sorted(
        values(topic.records(), "message_offset", "message_value", "emit_seq")
    )
    assert [record[1:] for record in records] == [
        ("first", -3),
        ("first", 7),
        ("second", -3),
        ("second", 7),
    ]
    assert len({offset for offset, *_ in records}) == 4


def test_category_windows_resume_after_restart(folder, run):
    feed = MicroBatchSource(folder, "raw_events")
    feed.deliver(make_event("purchase", price=1.0))
    aggregates.maintain_category_windows(feed.stream, folder / "windows", run)
    simulate_crash_before_commit(run)
    feed.deliver(make_event("purchase", noon_plus(minutes=-1), price=2.0))
    windows_df = aggregates.maintain_category_windows(
        feed.stream, folder / "windows", run
    )
    assert [
        value
        for _, value in sorted(values(windows_df, "window_start", "purchase_value"))
    ] == [2.0, 3.0, 3.0, 3.0, 1.0]


def test_feature_service_serves_point_in_time_values_exactly_once(spark, folder, run):
    def serve(events, *request_minutes):
        lookups = [
            {
                "request_id": minutes,
                "entity_id": "ann",
                "request_ts": noon_plus(minutes=minutes),
            }
            for minutes in request_minutes
        ]
        inbox_df = build_inbox_rows(
            make_input_df(spark, "raw_events", events),
            make_input_df(spark, "lookup_requests", lookups),
        )
        append_in_order(inbox_df, folder / "inbox", *INBOX_ORDER)
        service = FeatureService(folder / "service", min_eviction_rows=1)
        return service, service.serve(
            read_file_stream(folder / "inbox", INBOX_SCHEMA), run
        )

    serve(
        [
            make_event("click", noon_plus(days=-3), ingested_at=NOON),
            make_event("click"),
        ],
        -1,
        0,
    )
    simulate_crash_before_commit(run)
    late_event = make_event(
        "click", noon_plus(hours=-1), ingested_at=noon_plus(minutes=2)
    )
    future_event = make_event(
        "page_view", noon_plus(hours=24), ingested_at=noon_plus(minutes=3)
    )
    service, responses_df = serve([late_event, future_event], 1, 2, 3)
    assert values(
        responses_df, "request_id", "source", "as_of_ts", "events_24h", "clicks_1h"
    ) == [
        (-1, "missing", None, None, None),
        (0, "online", NOON, 1, 1),
        (1, "online", NOON, 1, 1),
        (2, "online", NOON, 2, 2),
        (3, "online", noon_plus(hours=24), 2, 0),
    ]
    assert values(service.offline.stored(), "batch_number", "as_of_ts") == [
        (0, NOON),
        (1, noon_plus(hours=24)),
    ]
    assert_has_values(
        get_single_row(service.online.current()),
        as_of_ts=noon_plus(hours=24),
        events_24h=2,
    )


def test_feature_service_scans_batch_three_times_and_handles_edge_case_requests(
    spark, folder, run
):
    duplicate_event = make_event(
        "purchase", price=2.0**100, session_id=None, category=None
    )
    events = [
        duplicate_event,
        duplicate_event,
        make_event(None, entity_id=""),
        make_event(entity_id=None),
        make_event("click", None),
    ]
    request_rows = [
        (1, "ann", NOON),
        (1, "ann", NOON),
        (2, "", NOON),
        (3, None, NOON),
        (4, "new", NOON),
        (5, "ann", None),
    ]
    requests_df = make_df_from_ddl(
        spark,
        "request_id long, entity_id string, request_ts timestamp_ntz",
        request_rows,
    )
    append_in_order(
        build_inbox_rows(make_input_df(spark, "raw_events", events), requests_df),
        folder / "inbox",
        *INBOX_ORDER,
    )
    read_counter = spark.sparkContext.accumulator(0)
    inbox_df = with_read_counter(
        read_file_stream(folder / "inbox", INBOX_SCHEMA), "entity_id", read_counter
    )
    service = FeatureService(folder / "service")
    assert values(
        service.serve(inbox_df, run),
        "request_id",
        "source",
        "events_24h",
        "purchase_value_24h",
    ) == [
        (1, "online", 2, 2.0**101),
        (1, "online", 2, 2.0**101),
        (2, "online", 1, 0.0),
        (3, "missing", None, None),
        (4, "missing", None, None),
    ]
    assert values(service.online.current(), "entity_id", "events_24h") == [
        ("", 1),
        ("ann", 2),
    ]
    assert read_counter.value == 3 * spark.read.parquet((folder / "inbox").path).count()


def test_materialization_applies_corrections_and_is_idempotent_on_replay(
    folder, stores, run
):
    feed = MicroBatchSource(folder, "event_messages")
    feed.deliver(make_message(payload(event_id="x", event_ts=noon_plus(hours=1))))
    feed.deliver(make_message(payload(event_id="x", entity_id="bob")))
    consumer.consume_and_materialize(feed.stream, stores, run)
    simulate_crash_before_commit(run)
    consumer.consume_and_materialize(feed.stream, stores, run)
    assert_has_values(
        get_single_row(stores.history.last_write()),
        entity_id="bob",
        as_of_ts=NOON,
        clicks_1h=1,
    )
    assert (stores.history.stored().count(), stores.online.stored().count()) == (2, 2)


def test_late_event_updates_totals_for_its_event_date_after_restart(folder, run):
    feed = MicroBatchSource(folder, "raw_events")
    feed.deliver(make_event("purchase", noon_plus(days=-30), price=1.0), make_event())
    aggregates.maintain_daily_totals(feed.stream, folder / "totals", run)
    simulate_crash_before_commit(run)
    feed.deliver(
        make_event("purchase", noon_plus(days=-30), price=2.0, ingested_at=NOON)
    )
    totals_df = aggregates.maintain_daily_totals(feed.stream, folder / "totals", run)
    assert values(totals_df, "events", "late_events", "purchase_value") == [
        (1, 0, 0.0),
        (2, 1, 3.0),
    ]


def test_publish_online_keeps_highest_write_seq_regardless_of_arrival_order(
    folder, stores, run
):
    feed = MicroBatchSource(folder, "feature_snapshots")
    earlier_write = make_snapshot(clicks_1h=1)
    later_write = make_snapshot(as_of_ts=noon_plus(days=-1), clicks_1h=2)
    for snapshot in (later_write, earlier_write):
        feed.deliver(snapshot)
        aggregates.publish_online(feed.stream, stores.online, run)
    assert '"clicks_1h":2' in get_single_row(stores.online.current())["store_value"]


def test_rolling_features_evict_expired_events_and_include_late_events(folder, run):
    feed = MicroBatchSource(folder, "raw_events")
    feed.deliver(
        make_event("click", noon_plus(days=-3)),
        make_event("click", noon_plus(days=-9), entity_id="idle"),
        make_event(),
    )
    maintain_rolling_features(feed.stream, folder / "rolling", run, min_eviction_rows=1)
    simulate_crash_before_commit(run)
    feed.deliver(
        make_event("page_view", noon_plus(hours=-24), category="toys"),
        make_event("click", noon_plus(days=-2)),
    )
    rows_by_entity = index_by_key(
        maintain_rolling_features(
            feed.stream, folder / "rolling", run, min_eviction_rows=1
        ),
        "entity_id",
    )
    assert_has_values(
        rows_by_entity["ann"],
        as_of_ts=NOON,
        events_24h=2,
        dominant_category="toys",
        clicks_1h=1,
    )
    assert_has_values(rows_by_entity["idle"], as_of_ts=noon_plus(days=-9), events_24h=1)
    assert sorted(
        values(RollingState(folder / "rolling/state").stored(), "event_ts")
    ) == [noon_plus(days=-n) for n in (9, 2, 1, 0)]


def test_requests_are_served_exactly_once(spark, folder, run):
    feed = MicroBatchSource(folder, "lookup_requests")
    served_df = serving.resolve_served_features(
        make_input_df(spark, "feature_snapshots", [make_snapshot()]),
        make_input_df(spark, "online_features", []),
    )
    feed.deliver({"request_id": 1, "entity_id": "ann"})
    requests.serve_requests(feed.stream, served_df, folder / "answers", run)
    simulate_crash_before_commit(run)
    feed.deliver({"request_id": 2})
    responses_df = requests.serve_requests(
        feed.stream, served_df, folder / "answers", run
    )
    assert values(responses_df, "request_id", "source") == [
        (1, "offline"),
        (2, "missing"),
    ]


def test_labels_join_requests_and_events_in_either_arrival_order(folder, run):
    request_feed = MicroBatchSource(folder, "lookup_requests")
    event_feed = MicroBatchSource(folder, "raw_events")
    request_feed.deliver(
        {"request_id": 1, "entity_id": "ann", "request_ts": noon_plus(days=-20)}
    )
    event_feed.deliver(
        make_event("purchase", noon_plus(hours=24), price=5.0),
        make_event("purchase", noon_plus(days=-20, hours=1), price=1.0),
    )
    requests.label_requests(
        request_feed.stream, event_feed.stream, folder / "labels", run
    )
    simulate_crash_before_commit(run)
    request_feed.deliver({"request_id": 2, "entity_id": "ann", "request_ts": NOON})
    event_feed.deliver(make_event("click", noon_plus(hours=1)))
    event_feed.deliver(make_event("purchase", noon_plus(days=-19), price=2.0))
    event_feed.deliver(make_event("purchase", noon_plus(hours=-1), price=9.0))
    labels_df = requests.label_requests(
        request_feed.stream, event_feed.stream, folder / "labels", run
    )
    assert values(labels_df, "request_id", "purchases", "purchase_value") == [
        (1, 2, 3.0),
        (2, 1, 5.0),
    ]


def test_late_purchase_does_not_scan_unaffected_date_partitions(folder, run):
    request_feed = MicroBatchSource(folder, "lookup_requests")
    event_feed = MicroBatchSource(folder, "raw_events")
    request_feed.deliver(
        *(
            {
                "request_id": days,
                "entity_id": "ann",
                "request_ts": noon_plus(days=-days),
            }
            for days in (0, 10, 20)
        )
    )
    requests.label_requests(
        request_feed.stream, event_feed.stream, folder / "labels", run
    )
    Table(folder / "labels/state", requests._SEEN_SPEC).compact()
    (unaffected_file,) = Path(folder.path).glob(
        "labels/state/*/event_date=2026-04-14/*.parquet"
    )
    unaffected_file.write_text("made up for the test: reading this would fail")
    event_feed.deliver(
        *(make_event("purchase", noon_plus(days=-days, hours=1)) for days in (0, 20))
    )
    labels_df = requests.label_requests(
        request_feed.stream, event_feed.stream, folder / "labels", run
    )
    assert values(labels_df, "request_id", "purchases") == [(0, 1), (10, 0), (20, 1)]


def test_topic_monitor_detects_duplicates_across_runs(folder, run):
    feed = MicroBatchSource(folder, "event_messages")
    record = make_message(payload(page=""))
    for _ in range(2):
        feed.deliver(record)
        hourly_metrics_df = monitor_topic(feed.stream, folder / "monitor", run)
        simulate_crash_before_commit(run)
    assert_has_values(
        get_single_row(hourly_metrics_df),
        hour_start=NOON,
        deliveries=2,
        records=1,
        blank_fields=1,
        status="warning",
    )


def test_hot_entities_are_detected_with_far_fewer_counters_than_entities(folder, run):
    feed = MicroBatchSource(folder, "raw_events")
    for batch_number, event_counts in enumerate(
        [{"early": 600, "": 200}, {"": 200}, {"": 200, "minor": 100}]
    ):
        entity_ids = [
            name for name, count in event_counts.items() for _ in range(count)
        ] + [f"{batch_number}-{n}" for n in range(1500)]
        feed.deliver(*(make_event(entity_id=name) for name in [*entity_ids, None]))
        hot_entities_df = track_hot_entities(
            feed.stream, folder / "hot", run, share=0.1, counters=90
        )
        simulate_crash_before_commit(run)
    rows_by_entity = index_by_key(hot_entities_df, "entity_id")
    assert set(rows_by_entity) == {"early", ""}
    for row in rows_by_entity.values():
        assert row["total_events"] == 5800
        assert 600 <= row["estimated_events"] <= 600 + 5800 * 3 / 90


def test_gaps_alert_only_after_reaching_duration_thresholds(spark, folder, stores, run):
    feed = MicroBatchSource(folder, "event_messages")
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot(name) for name in ("brief", "stuck", "slow", "busy")],
    )
    stores.history.append(history_df)

    def upsert_online(*entries):
        stores.online.upsert(make_input_df(spark, "online_features", list(entries)))

    def collect_alerts_at(seconds, *active_entities):
        now = noon_plus(seconds=seconds)
        feed.deliver(
            *(
                make_message(payload(entity_id=name, event_ts=now), broker_ts=now)
                for name in ["busy", *active_entities]
            )
        )
        alerts_df = monitor_gaps(feed.stream, stores, folder / "gaps", run).filter(
            "alert"
        )
        upsert_online(make_online_entry("busy", as_of_ts=now))
        return values(
            alerts_df, "entity_id", "gap", "open_seconds", "severity", "resolved"
        )

    upsert_online(
        make_online_entry("stuck", clicks_1h=9),
        make_online_entry("slow"),
        make_online_entry("busy"),
    )
    assert collect_alerts_at(10, "slow") == []
    upsert_online(make_online_entry("brief"))
    slow_alert = ("slow", "unserved_events", 300.0, "warning")
    assert collect_alerts_at(310) == [
        (*slow_alert, False),
        ("stuck", "mismatch", 300.0, "warning", False),
    ]
    upsert_online(make_online_entry("slow", as_of_ts=noon_plus(seconds=10)))
    assert collect_alerts_at(1810) == [
        (*slow_alert, True),
        ("stuck", "mismatch", 1800.0, "error", False),
    ]


@pytest.mark.parametrize("batch_size", [2, 5])
def test_stalled_updater_raises_same_alerts_regardless_of_batch_size(
    spark, folder, stores, run, batch_size
):
    # The truncated online value is synthetic test data.
    stores.history.append(
        make_input_df(
            spark,
            "feature_snapshots",
            [make_snapshot("orphan"), make_snapshot("timely")],
        )
    )
    stores.online.upsert(
        make_input_df(
            spark,
            "online_features",
            [make_online_entry("orphan", '{"entity_id": "orp')],
        )
    )
    arrival_seconds = {
        "timely": 0,
        "error": 7200,
        "warning": 8700,
        "fresh": 8701,
        "last": 9000,
    }
    backlog = [
        make_message(
            payload(entity_id=name, event_ts=noon_plus(seconds=s)),
            broker_ts=noon_plus(seconds=s),
        )
        for name, s in arrival_seconds.items()
    ]
    feed = MicroBatchSource(folder, "event_messages")
    materializer = consumer.FeatureMaterializer(stores)
    for start in range(0, len(backlog), batch_size):
        feed.deliver(*backlog[start : start + batch_size])

    def stalled_updater(decoded_df, batch_id):
        materializer(decoded_df.filter("entity_id = 'timely'"), batch_id)

    alerts_df = monitor_gaps(
        feed.stream, stores, folder / "gaps", run, updater=stalled_updater
    ).filter("alert")
    assert values(alerts_df, "entity_id", "gap", "open_seconds", "severity") == [
        ("error", "unserved_events", 1800.0, "error"),
        ("orphan", "corrupt", 9000.0, "error"),
        ("warning", "unserved_events", 300.0, "warning"),
    ]
