"""Export events and snapshots to a warehouse, as a file bundle or as partitioned tables."""

from __future__ import annotations

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.times import parse_iso
from featureloom.jobs.parallel import run_concurrently
from featureloom.operators.rows import create_literal_df, union_by_name
from featureloom.plans import warehouse
from featureloom.plans.history import deduplicate_snapshots
from featureloom.schemas import COUNT, TEXT, TIME
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.exports import (
    read_jsonl,
    overwrite_date_partitions,
    write_jsonl,
)
from featureloom.sources.files import Location
from featureloom.sources.stores import (
    EVENT_CLUSTER_COLUMNS,
    EVENT_PARTITIONING,
    SNAPSHOT_CLUSTER_COLUMNS,
    SNAPSHOT_PARTITIONING,
)

_MANIFEST_SCHEMA = schemas.build_schema(
    asset=TEXT,
    row_count=COUNT,
    entities=COUNT,
    min_ts=TIME,
    max_ts=TIME,
    null_categories=COUNT,
)


class _Asset(NamedTuple):
    """A dataset in the bundle, with the paths of its entity, timestamp and category fields."""

    name: str
    rows: DataFrame
    entity: str
    time: str
    category: str

    def measure(self, bundle: Location) -> DataFrame:
        """Compute the asset's manifest row, reading only those three fields from the written files."""
        field_paths = (
            path.partition(".") for path in (self.entity, self.time, self.category)
        )
        field_types = {
            name: schemas.build_schema(**{nested: TEXT}) if nested else TEXT
            for name, _, nested in field_paths
        }
        records = read_jsonl(bundle / self.name, schemas.build_schema(**field_types))
        stats = records.withColumn("time", parse_iso(F.col(self.time))).agg(
            F.lit(self.name),
            F.count("*"),
            F.count_distinct(self.entity),
            F.min("time"),
            F.max("time"),
            F.count_if(F.isnull(self.category)),
        )
        return stats.toDF(*_MANIFEST_SCHEMA.names)


def _build_assets(events: DataFrame, settings: Settings) -> list[_Asset]:
    envelopes = warehouse.to_envelopes(events, settings).drop("emit_seq")
    event_rows = warehouse.to_event_rows(events).drop("emit_seq")
    snapshot_rows = warehouse.to_snapshot_rows(events).orderBy("entity_id")
    return [
        _Asset(
            "pubsub_messages",
            envelopes,
            "ordering_key",
            "payload.event_ts",
            "attributes.category",
        ),
        _Asset("raw_event_rows", event_rows, "entity_id", "event_ts", "category"),
        _Asset(
            "feature_snapshot_rows",
            snapshot_rows,
            "entity_id",
            "last_active_ts",
            "dominant_category",
        ),
    ]


def _build_definition_files(settings: Settings) -> dict[str, str]:
    """Return the topic config and table DDL to create downstream, keyed by file name."""
    topic = {
        "name": settings.topic_path,
        "message_format": "json",
        "ordering_enabled": True,
        "ordering_key_field": "entity_id",
    }
    return {
        "topic.json": json.dumps(topic, indent=2),
        "event_table.sql": warehouse.build_table_ddl(
            settings.warehouse_event_table,
            schemas.EVENT_SCHEMA,
            EVENT_PARTITIONING.source,
            EVENT_CLUSTER_COLUMNS,
            settings,
        ),
        "snapshot_table.sql": warehouse.build_table_ddl(
            settings.warehouse_snapshot_table,
            schemas.SNAPSHOT_SCHEMA,
            SNAPSHOT_PARTITIONING.source,
            SNAPSHOT_CLUSTER_COLUMNS,
            settings,
        ),
    }


def export_bundle(
    events: DataFrame, bundle: Location, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite ``bundle`` with an export of the application ``events`` and return its manifest.

    The bundle contains envelopes, event rows and snapshot rows as JSON Lines, the topic and table
    definitions, and ``summary.json``, which is written last. The manifest is computed from the written files.
    """
    assets = _build_assets(events, settings)
    definitions = _build_definition_files(settings)
    run_concurrently(
        bundle.spark,
        *(partial(write_jsonl, asset.rows, bundle / asset.name) for asset in assets),
    )
    for name, content in definitions.items():
        (bundle / name).write_text(content)

    manifest = union_by_name(*(asset.measure(bundle) for asset in assets)).collect()
    counts = {row.asset: row.row_count for row in manifest}
    paths = {name: (bundle / name).path for name in [*counts, *definitions]}
    summary = {"topic": settings.topic_path, "row_counts": counts, "paths": paths}
    (bundle / "summary.json").write_text(json.dumps(summary, indent=2))
    return create_literal_df(events.sparkSession, manifest, _MANIFEST_SCHEMA)


def load_events(events: DataFrame, table: Location, rejects: Location) -> DataFrame:
    """Load stored events into the warehouse ``table``, overwriting their date partitions, and report per date.

    Rows with a null required column go to ``rejects`` instead. Every date in ``events`` is overwritten in
    both outputs, even if one of them receives no rows for it. All other partitions are left unchanged.
    """
    validated = warehouse.with_null_columns(events.select(*schemas.EVENT_SCHEMA.names))
    is_valid = F.array_size("null_columns") == 0
    validity_by_date = (
        EVENT_PARTITIONING.add_to(validated)
        .groupBy(EVENT_PARTITIONING.column)
        .agg(F.collect_set(is_valid))
        .collect()
    )

    def overwrite_partitions(
        df: DataFrame, target: Location, valid_flag: bool
    ) -> DataFrame:
        empty_dates = [
            day for day, flags in validity_by_date if valid_flag not in flags
        ]
        return overwrite_date_partitions(
            df,
            target,
            EVENT_PARTITIONING,
            [*EVENT_CLUSTER_COLUMNS, "event_id"],
            empty_dates,
        )

    loaded, quarantined = run_concurrently(
        events.sparkSession,
        lambda: overwrite_partitions(
            validated.filter(is_valid).drop("null_columns"), table, True
        ),
        lambda: overwrite_partitions(validated.filter(~is_valid), rejects, False),
    )
    return warehouse.build_event_load_report(loaded, quarantined)


def load_snapshots(history: DataFrame, table: Location) -> DataFrame:
    """Load deduplicated snapshots into the warehouse ``table``, overwriting their partitions, and report per date."""
    sort_columns = [*SNAPSHOT_CLUSTER_COLUMNS, "as_of_ts"]
    return warehouse.build_snapshot_load_report(
        overwrite_date_partitions(
            deduplicate_snapshots(history), table, SNAPSHOT_PARTITIONING, sort_columns
        )
    )
