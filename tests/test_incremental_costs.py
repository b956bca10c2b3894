"""Check that incremental operations avoid unnecessary I/O by corrupting unneeded files or inspecting query plans."""

from pathlib import Path

from pyspark.sql import DataFrameWriter

from featureloom.jobs import ingest, materialize
from featureloom.jobs.materialize import build_incremental_snapshots
from featureloom.plans.features import entity_features
from featureloom.plans.serving import resolve_served_features
from featureloom.session import configured
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged
from featureloom.sources.table import BatchId
from featureloom.streaming.requests import ServedValues
from featureloom.streaming.rolling_features import ENTITY_PARTITIONING, RollingState
from tests.builders import (
    noon_plus,
    make_event,
    make_input_df,
    make_message,
    payload,
    make_snapshot,
)
from tests.comparison import assert_same_rows, records, values


def corrupt_unneeded_files(table, is_needed):
    files = [
        file
        for file in Path(table.location.path).rglob("*.parquet")
        if not is_needed(file.parent.name)
    ]
    assert files
    for file in files:
        file.write_text("made up for the test: reading this would fail")


def find_shuffled_paths(plan, is_shuffled=False):
    """Yield the root paths of Parquet scans below an Exchange node in a physical plan."""
    if plan.nodeName().startswith("Scan parquet") and is_shuffled:
        yield plan.relation().location().rootPaths().mkString(" ")
    for i in range(plan.children().size()):
        yield from find_shuffled_paths(
            plan.children().apply(i), is_shuffled or plan.nodeName() == "Exchange"
        )


def test_event_store_read_shuffles_only_modified_partitions(spark, stores):
    updated_event = make_event("click", noon_plus(days=-5))
    unchanged_event = make_event("click", noon_plus(days=-9))
    stores.events.seed(
        make_input_df(spark, "raw_events", [updated_event, unchanged_event])
    )
    stores.events.put(
        make_input_df(spark, "raw_events", [updated_event | {"price": 1.0}])
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        shuffled_paths = " ".join(
            find_shuffled_paths(
                stores.events.current()._jdf.queryExecution().executedPlan()
            )
        )
    assert (
        "event_date=2026-04-19" in shuffled_paths
        and "event_date=2026-04-15" not in shuffled_paths
    )
    assert values(stores.events.current(), "price") == [1.0, None]


def test_merge_scans_store_once_and_rescans_only_rewritten_partitions(
    spark, stores, monkeypatch
):
    stores.events.seed(
        make_input_df(
            spark,
            "raw_events",
            [make_event(event_id="x"), make_event("click", noon_plus(days=-9))],
        )
    )
    backlog_df = make_input_df(
        spark,
        "event_messages",
        [make_message(payload(event_id="x", event_ts=noon_plus(days=1)))],
    )
    scanned_paths = []

    def record_scans(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for i in range(leaves.size()):
            scanned_paths.extend(find_shuffled_paths(leaves.apply(i), is_shuffled=True))

    original_collect = type(backlog_df).collect
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        type(backlog_df), "collect", lambda df: record_scans(df) or original_collect(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: record_scans(writer._df) or original_write(writer, path),
    )
    ingest.merge_backlog(backlog_df, stores)
    assert [
        sum(f"event_date=2026-04-{day}" in paths for paths in scanned_paths)
        for day in (15, 24)
    ] == [1, 2]
    assert sorted(values(stores.events.stored(), "event_ts")) == [
        noon_plus(days=-9),
        noon_plus(days=1),
    ]


def test_write_does_not_scan_history_or_list_commits(spark, stores, monkeypatch):
    stores.history.append(
        make_input_df(spark, "feature_snapshots", [make_snapshot(write_seq=41)])
    )
    corrupt_unneeded_files(stores.history, lambda _: False)
    listed_paths, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda location, *prefix: listed_paths.append(location.path)
        or original_names(location, *prefix),
    )
    assert (
        stores.history.record(
            make_input_df(spark, "feature_snapshots", [make_snapshot()])
        ).count()
        == 1
    )
    assert (
        stores.history.last_write_seq() == 42
        and stores.history.location.path not in listed_paths
    )


def test_finds_latest_commit_when_pointer_is_stale_or_missing(spark, stores):
    for _ in range(2):
        stores.history.record(
            make_input_df(spark, "feature_snapshots", [make_snapshot()])
        )
    for pointer in ("1\n", ""):
        (stores.history.location / "_newest").write_text(pointer)
        assert stores.history.last_write_seq() == 2


def test_incremental_snapshots_read_old_partitions_only_for_corrections(
    spark, folder, stores
):
    bob_latest_event = make_event("click", noon_plus(days=-3), entity_id="bob")
    latest_event = make_event("click", noon_plus(hours=30), entity_id=None)
    old_events = [
        make_event("click", noon_plus(days=-9), entity_id=entity_id)
        for entity_id in ("bob", "idle")
    ]
    stores.events.seed(
        make_input_df(
            spark,
            "raw_events",
            [*old_events, bob_latest_event, make_event(), latest_event],
        )
    )
    previous_df = staged(entity_features(stores.events.current()))

    corrections_df = make_input_df(
        spark,
        "raw_events",
        [
            bob_latest_event | {"entity_id": "cy"},
            latest_event | {"event_ts": noon_plus(hours=13)},
        ],
    )
    stores.events.put(corrections_df)
    previous_df = staged(
        build_incremental_snapshots(previous_df, corrections_df, stores.events, folder)
    )
    assert_same_rows(previous_df, entity_features(stores.events.current()))

    new_events_df = make_input_df(
        spark, "raw_events", [make_event("purchase", noon_plus(hours=14), price=2.0)]
    )
    stores.events.put(new_events_df)
    expected = records(entity_features(stores.events.current()))
    corrupt_unneeded_files(
        stores.events, lambda partition: partition != "event_date=2026-04-15"
    )
    assert_same_rows(
        build_incremental_snapshots(previous_df, new_events_df, stores.events, folder),
        expected,
    )


def test_incremental_snapshots_deduplicate_modified_partitions_and_window_once_each(
    spark, folder, stores, monkeypatch
):
    backdated_event = make_event("click", noon_plus(days=-3), entity_id="bob")
    reassigned_event = make_event("click", noon_plus(days=-3), entity_id="gone")
    old_events = [
        make_event("click", noon_plus(days=-days), entity_id=entity_id)
        for days, entity_id in [(9, "bob"), (9, "idle"), (3, "cy")]
    ]
    stores.events.seed(
        make_input_df(
            spark,
            "raw_events",
            [*old_events, backdated_event, reassigned_event, make_event()],
        )
    )
    previous_df = staged(entity_features(stores.events.current()))
    corrections_df = make_input_df(
        spark,
        "raw_events",
        [
            backdated_event | {"event_ts": noon_plus(days=-12)},
            reassigned_event | {"entity_id": "idle"},
        ],
    )
    stores.events.put(corrections_df)
    expected = records(entity_features(stores.events.current()))

    def has_dedup_step(df):
        return "row_number" in df._jdf.queryExecution().optimizedPlan().toString()

    dedup_flags = []
    for name in ("staged", "newest"):
        action = getattr(materialize, name)
        monkeypatch.setattr(
            materialize,
            name,
            lambda df, arg, original=action: dedup_flags.append(has_dedup_step(df))
            or original(df, arg),
        )
    snapshots_df = build_incremental_snapshots(
        previous_df, corrections_df, stores.events, folder
    )
    assert sum(dedup_flags) == 1 and has_dedup_step(snapshots_df)
    assert_same_rows(snapshots_df, expected)


def test_single_row_batch_reads_only_its_rolling_state_bucket(spark, folder):
    state = RollingState(folder / "state")
    state.add(
        make_input_df(
            spark,
            "raw_events",
            [make_event(entity_id=entity_id) for entity_id in ["ann", *"bcdefgh"]],
        ),
        BatchId("stream", 0),
    )
    state.compact()
    batch_df = make_input_df(spark, "raw_events", [make_event()])
    target_partition = (
        f"entity_bucket={ENTITY_PARTITIONING.add_to(batch_df).first().entity_bucket}"
    )
    corrupt_unneeded_files(state, lambda partition: partition == target_partition)
    state.add(batch_df, BatchId("stream", 1))
    assert values(
        state.features(state.of_entities(batch_df, folder / "work")),
        "entity_id",
        "events_24h",
    ) == [("ann", 2)]


def test_rolling_state_prunes_events_outside_lookback_windows(spark, folder):
    offsets_by_entity = {
        "changed": [-25, -24, 0],
        "asked": [-55, -54, -30, 0],
        "joined_later": [-28, 0],
        "idle": [0],
    }
    events = [
        make_event("click", noon_plus(hours=offset), entity_id=entity_id)
        for entity_id, offsets in offsets_by_entity.items()
        for offset in offsets
    ]
    state = RollingState(folder / "state", "ingested_at")
    state.add(make_input_df(spark, "raw_events", events), BatchId("stream", 0))
    requests = [
        {
            "request_id": offset,
            "entity_id": entity_id,
            "request_ts": noon_plus(hours=offset),
        }
        for entity_id, offset in [("asked", -29), ("joined_later", -27), (None, -1)]
    ]
    changed_df = make_input_df(spark, "raw_events", events[:1])
    requests_df = make_input_df(spark, "lookup_requests", requests)
    window_events_df = state.of_entities(changed_df, folder / "work", requests_df)
    expected = {"asked": [-54, -30, 0], "changed": [-24, 0], "joined_later": [-28, 0]}
    assert sorted(values(window_events_df, "entity_id", "event_ts")) == [
        (entity_id, noon_plus(hours=offset))
        for entity_id, offsets in expected.items()
        for offset in offsets
    ]
    assert values(state.features(window_events_df), "entity_id", "events_24h") == [
        ("changed", 2)
    ]


def test_single_lookup_reads_only_its_served_values_bucket(spark, folder):
    history_df = make_input_df(
        spark,
        "feature_snapshots",
        [make_snapshot(entity_id) for entity_id in ["ann", *"bcdefgh"]],
    )
    served_values = ServedValues(
        folder / "served",
        resolve_served_features(
            history_df, make_input_df(spark, "online_features", [])
        ),
    )
    request_df = make_input_df(
        spark,
        "lookup_requests",
        [{"request_id": 1, "entity_id": "ann", "request_ts": noon_plus(hours=1)}],
    )
    target_partition = (
        f"entity_bucket={ENTITY_PARTITIONING.add_to(request_df).first().entity_bucket}"
    )
    corrupt_unneeded_files(
        served_values, lambda partition: partition == target_partition
    )
    assert values(
        served_values.answer(request_df, folder / "work"), "entity_id", "source"
    ) == [("ann", "offline")]
