"""Test tables, stores, exports and scratch directories."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.sources import exports
from featureloom.sources.datasets import load, load_strictly
from featureloom.sources.scratch import create_scratch_dir, staged
from featureloom.sources.stores import EventStore
from featureloom.sources.table import BatchId, ConcurrentWriteError, TableSpec, Table
from featureloom.sources.topics import from_kafka_rows, to_kafka_rows
from tests.builders import (
    NOON,
    noon_plus,
    make_event,
    make_input_df,
    make_snapshot,
    make_df_from_ddl,
)
from tests.comparison import assert_has_values, get_single_row, values


@pytest.fixture
def table(folder):
    return Table(
        folder / "table",
        TableSpec(schemas.build_schema(key=schemas.TEXT, n=schemas.COUNT), ["key"]),
    )


def make_key_value_df(spark, **pairs):
    return make_df_from_ddl(spark, "key string, n long", list(pairs.items()))


def test_missing_store_reads_as_empty_with_expected_schema(stores):
    assert stores.events.is_empty()
    assert (
        stores.events.between(noon_plus(days=-1), NOON).schema == schemas.EVENT_SCHEMA
    )
    stores.events.compact()
    assert not stores.root.exists()


def test_upsert_keeps_latest_write_per_key_before_and_after_compaction(spark, table):
    table.overwrite(make_key_value_df(spark, a=1, b=1))
    table.upsert(make_key_value_df(spark, b=3, c=3))
    table.upsert(make_key_value_df(spark, c=2))
    expected = [("a", 1), ("b", 3), ("c", 2)]
    assert values(table.current(), "key", "n") == expected
    assert table.superseded() == []
    table.compact()
    assert values(table.stored(), "key", "n") == expected
    assert len(table.superseded()) == 3


def test_append_is_idempotent_per_stream_and_batch(spark, table):
    for batch_id in [
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("two", 0),
    ]:
        table.append(make_key_value_df(spark, a=batch_id.number), batch_id)
    assert table.stored().count() == 3
    table.compact()
    assert table.has_taken(BatchId("one", 1))


def test_failed_write_leaves_table_readable_and_writable(spark, table):
    table.overwrite(make_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(
            table.current().withColumn("n", F.raise_error("disk on fire").cast("long"))
        )
    assert values(table.current(), "n") == [1]
    table.overwrite(table.current().withColumn("n", F.col("n") + 1))
    assert values(table.current(), "n") == [2]


@pytest.mark.parametrize(
    ("key", "expected"), [(["key"], [3, 4]), ([], [0, 1, 2, 3, 4])]
)
def test_max_appends_triggers_auto_compaction(spark, table, key, expected):
    compacting_table = Table(
        table.location, TableSpec(table.layout.schema, key, max_appends=2)
    )
    for n in range(5):
        compacting_table.append(make_key_value_df(spark, a=n))
    assert values(compacting_table.stored(), "n") == expected
    assert (
        len({Path(file).parent for file in compacting_table.stored().inputFiles()}) <= 3
    )


def test_write_aborts_on_concurrent_commit(spark, table, monkeypatch):
    concurrent_writer = Table(table.location, table.layout)
    original_write = table._write

    def write_with_conflict(df):
        concurrent_writer.upsert(make_key_value_df(spark, rival=1))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_with_conflict)
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(make_key_value_df(spark, a=1))
    assert values(table.current(), "key") == ["rival"]


def test_correction_moves_event_and_compaction_rewrites_only_affected_partitions(
    spark, folder
):
    store = EventStore(folder / "events")
    moved_event = make_event(event_ts=noon_plus(days=-5))
    null_ts_event = make_event(event_ts=None)
    unchanged_event = make_event(event_ts=noon_plus(days=-9))
    store.seed(
        make_input_df(
            spark, "raw_events", [moved_event, null_ts_event, unchanged_event]
        )
    )
    original_files = set(store.stored().inputFiles())
    store.put(
        make_input_df(
            spark,
            "raw_events",
            [moved_event | {"event_ts": NOON}, null_ts_event | {"event_ts": NOON}],
        )
    )
    assert store.between(noon_plus(days=-6), noon_plus(days=-4)).isEmpty()
    store.compact()
    assert values(store.stored(), "event_date") == [
        date(2026, 4, 15),
        date(2026, 4, 24),
        date(2026, 4, 24),
    ]
    (retained_file,) = original_files & set(store.stored().inputFiles())
    assert "event_date=2026-04-15" in retained_file
    assert len(store.superseded()) == 3
    assert not any(
        path in file
        for path in store.superseded()
        for file in store.stored().inputFiles()
    )


def test_range_read_is_end_exclusive_and_prunes_partitions(spark, stores):
    timestamps = [
        noon_plus(days=-1),
        NOON,
        noon_plus(hours=12, microseconds=-1),
        noon_plus(hours=12),
        None,
    ]
    stores.events.seed(
        make_input_df(
            spark, "raw_events", [make_event(event_ts=ts) for ts in timestamps]
        )
    )
    for file in Path(stores.events.location.path).glob(
        "*/event_date=2026-04-2[35]/*.parquet"
    ):
        file.write_text("made up for the test: reading this would fail")
    assert (
        sorted(values(stores.events.between(NOON, noon_plus(hours=12)), "event_ts"))
        == timestamps[1:3]
    )


def test_history_compaction_deduplicates_by_event_time_then_write_order(spark, stores):
    duplicates = [
        make_snapshot(clicks_1h=1),
        make_snapshot(clicks_1h=2),
        make_snapshot(clicks_1h=3, last_active_ts=noon_plus(hours=-1)),
    ]
    assert (
        stores.history.append(
            make_input_df(spark, "feature_snapshots", duplicates)
        ).count()
        == 3
    )
    stores.history.compact()
    assert values(stores.history.stored(), "clicks_1h") == [2]
    stores.history.record(
        make_input_df(
            spark, "feature_snapshots", [make_snapshot(clicks_1h=4, write_seq=0)]
        )
    )
    assert values(stores.history.current(), "clicks_1h") == [4]


def test_correction_replaces_matching_snapshots_and_preserves_other_rows(spark, stores):
    other_snapshots = [
        make_snapshot("bob"),
        make_snapshot("bob"),
        make_snapshot(feature_version="v2"),
        make_snapshot(as_of_ts=noon_plus(days=-1)),
    ]
    stores.history.append(
        make_input_df(
            spark,
            "feature_snapshots",
            [make_snapshot(), make_snapshot(), *other_snapshots],
        )
    )
    stores.history.correct(
        make_input_df(
            spark,
            "feature_snapshots",
            [make_snapshot(clicks_1h=9, last_active_ts=noon_plus(hours=-1))],
        )
    )
    assert values(stores.history.stored(), "clicks_1h") == [2, 2, 2, 2, 9]
    assert stores.history.current().count() == 4


def test_csv_export_round_trips_strings_and_is_standard_csv(spark, folder):
    strings = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#x",
        "null",
        "name",
        "é😀",
    ]
    df = make_df_from_ddl(
        spark,
        "name string, time timestamp_ntz",
        [(text, noon_plus(microseconds=1)) for text in strings],
    )
    for _ in range(2):
        exports.write_csv(df.coalesce(1), folder / "csv")
    assert exports.read_csv(folder / "csv", df.schema).collect() == df.collect()
    (file,) = Path(folder.path, "csv").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        assert [row["name"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in strings
        ]


def test_export_does_not_overwrite_unrelated_files(spark, folder):
    (folder / "notes.txt").write_text("keep")
    for target in (folder, folder / "notes.txt"):
        with pytest.raises(FileExistsError):
            exports.write_jsonl(spark.range(1), target)
    assert (folder / "notes.txt").read_text() == "keep"


def test_load_missing_or_corrupt_input_tables(spark, tmp_path):
    (tmp_path / "online_features.parquet").write_text(
        "made up for the test: not Parquet"
    )
    assert load(spark, str(tmp_path), "raw_events").isEmpty()
    for table_name, expected_error in {
        "raw_events": "PATH_NOT_FOUND",
        "online_features": "not a Parquet file",
    }.items():
        with pytest.raises(Exception, match=expected_error):
            load_strictly(spark, str(tmp_path), table_name)
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path / "misspelled"), "raw_events")


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    scratch_path = create_scratch_dir(spark, "a").path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in staged(spark.range(3)).inputFiles()
    )


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = make_df_from_ddl(
        spark,
        "emit_seq long, message_key string, message_value string",
        [(7, "zoë", "{}")],
    )
    kafka_df = to_kafka_rows(messages_df).selectExpr(
        "*",
        "3 AS partition",
        "41L AS offset",
        "TIMESTAMP '2026-04-24 12:00:00Z' AS timestamp",
    )
    record = get_single_row(from_kafka_rows(kafka_df))
    assert_has_values(
        record,
        **get_single_row(messages_df),
        partition_id=3,
        message_offset=41,
        broker_ts=NOON
    )
