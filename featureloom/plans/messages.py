"""Parse topic records into flat events, then validate, deduplicate and classify them for upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.evaluation import build_struct, evaluate_once
from featureloom.functions.json_values import (
    as_number,
    as_string,
    is_missing_or_null,
    extract_member_json,
    build_object_schema,
    with_json_object,
)
from featureloom.functions.times import parse_iso
from featureloom.operators.rows import get_latest_per_key
from featureloom.operators.skew import salted_lookup_join
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.scratch import staged

_MESSAGE_SCHEMA = build_object_schema(
    *schemas.EVENT_HEADER_SCHEMA.names,
    metadata=build_object_schema(*schemas.EVENT_DETAILS_SCHEMA.names, "attributes"),
)
_OPTIONAL_FIELDS = ("product_id", "category", "price")
_COMPARED_COLUMNS = [
    name
    for name in schemas.EVENT_SCHEMA.names
    if name not in ("event_id", "attributes_json")
]


def parse_schema_version(member: Column) -> Column:
    """Parse the schema version from a JSON member: the default if absent, null if not a string."""
    return F.when(member.isNull(), schemas.DEFAULT_SCHEMA_VERSION).otherwise(
        as_string(member)
    )


def _flatten_message(message: Column) -> Column:
    """Flatten a parsed message into an event struct. Fields with the wrong JSON type become null."""
    metadata = message["metadata"]
    attributes = extract_member_json(
        F.col("message_value"), "$.metadata.attributes", metadata["attributes"]
    )
    fields = {
        "event_id": as_string(message["event_id"]),
        "entity_id": as_string(message["entity_id"]),
        "event_type": as_string(message["event_type"]),
        "event_ts": parse_iso(as_string(message["event_ts"])),
        "schema_version": parse_schema_version(message["schema_version"]),
        "session_id": as_string(metadata["session_id"]),
        "page": as_string(metadata["page"]),
        "product_id": as_string(metadata["product_id"]),
        "category": as_string(metadata["category"]),
        "price": as_number(metadata["price"]),
        "attributes_json": F.coalesce(attributes, F.lit("{}")),
    }
    return build_struct(fields)


def _first_validation_error(message: Column, event: Column) -> Column:
    """Return the name of the first failed validation check, or null if all checks pass."""
    metadata = message["metadata"]
    error_conditions = {
        "json": message.isNull(),
        "event_id": event["event_id"].isNull(),
        "entity_id": event["entity_id"].isNull(),
        "event_type": event["event_type"].isNull()
        | ~event["event_type"].isin(*schemas.EVENT_TYPES),
        "event_ts": event["event_ts"].isNull(),
        "schema_version": event["schema_version"].isNull(),
        "metadata": metadata.isNull(),
        "session_id": event["session_id"].isNull(),
        "page": event["page"].isNull(),
        **{
            name: event[name].isNull() & ~is_missing_or_null(metadata[name])
            for name in _OPTIONAL_FIELDS
        },
        "attributes": ~event["attributes_json"].startswith("{"),
    }
    return F.coalesce(
        *(F.when(condition, name) for name, condition in error_conditions.items())
    )


def decode(records: DataFrame) -> DataFrame:
    """Add the flattened event columns and ``reason`` to each record of a batch or stream.

    ``reason`` is null for a valid message. Otherwise it names the first failed check, and the event
    columns must not be used. Types are not coerced: a numeric id is invalid, like a missing one. The
    JSON is parsed once, inside the JVM.
    """
    message = F.col("_message")
    event = F.col("_event")
    return (
        with_json_object(records, F.col("message_value"), "_message", _MESSAGE_SCHEMA)
        .withColumn("_event", _flatten_message(message))
        .withColumn("reason", evaluate_once(_first_validation_error(message, event)))
        .select(*records.columns, "_event.*", "reason")
    )


def select_valid_events(decoded: DataFrame) -> DataFrame:
    """Return the events from valid records, with their topic partition and offset."""
    return decoded.filter("reason IS NULL").drop(
        "message_key", "message_value", "reason"
    )


def invalid(decoded: DataFrame) -> DataFrame:
    """Return the invalid records, unchanged, with their ``reason``."""
    return decoded.filter("reason IS NOT NULL").drop(*schemas.EVENT_SCHEMA.names)


def drop_redeliveries(records: DataFrame) -> DataFrame:
    """Drop redelivered records. Rows with the same partition and offset are exact duplicates."""
    return records.distinct()


def deduplicate_by_arrival(events: DataFrame) -> DataFrame:
    """Deduplicate :func:`select_valid_events` output by event id, keeping the latest arrival."""
    order_columns = [
        name for name in schemas.ARRIVAL_SCHEMA.names if name in events.columns
    ]
    return get_latest_per_key(events, ["event_id"], order_columns)


def is_supported_version(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether ``schema_version`` exactly matches a supported version; never null."""
    return F.coalesce(F.col("schema_version").isin(settings.versions), F.lit(False))


def classify_records(
    decoded: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each distinct record as ``accepted``, ``unsupported_version`` or ``invalid``."""
    is_valid = F.isnull("reason")
    outcome = F.when(~is_valid, "invalid").when(
        is_supported_version(settings), "accepted"
    )
    classified = decoded.select(
        *schemas.RECORD_KEY,
        F.when(is_valid, F.col("event_id")).alias("event_id"),
        F.when(is_valid, F.col("schema_version")).alias("schema_version"),
        outcome.otherwise("unsupported_version").alias("outcome"),
    )
    return drop_redeliveries(classified)


def with_halt_offsets(decoded: DataFrame) -> DataFrame:
    """Add ``halted_at``, the partition's first invalid offset, and flag rows from it onward as ``blocked``."""
    halt_offsets = (
        invalid(decoded)
        .groupBy("partition_id")
        .agg(F.min("message_offset").alias("halted_at"))
    )
    joined = salted_lookup_join(decoded, staged(halt_offsets), ["partition_id"])
    return joined.withColumn(
        "blocked", F.expr("coalesce(message_offset >= halted_at, false)")
    )


def build_halt_report(flagged_records: DataFrame) -> DataFrame:
    """Summarize per-partition progress from :func:`with_halt_offsets` output, counting each record once."""
    records = flagged_records.select(
        *schemas.RECORD_KEY,
        "halted_at",
        "blocked",
        F.isnotnull("reason").alias("is_invalid"),
    ).distinct()
    return records.groupBy("partition_id").agg(
        F.expr("if(any(blocked), 'halted', 'drained')").alias("status"),
        F.min("halted_at").alias("halted_at"),
        F.count_if(~F.col("blocked")).alias("accepted"),
        F.count_if("blocked").alias("blocked"),
        F.count_if("is_invalid").alias("blocked_invalid"),
    )


def _arrival_struct(events: DataFrame) -> Column:
    columns = (
        F.col(f.name) if f.name in events.columns else F.lit(None).cast(f.dataType)
        for f in schemas.ARRIVAL_SCHEMA
    )
    return build_struct(dict(zip(schemas.ARRIVAL_SCHEMA.names, columns)))


def classify_upserts(
    incoming: DataFrame, stored: DataFrame, *, mark_newer: bool = False
) -> DataFrame:
    """Classify each ``incoming`` event, unique by id, as ``inserted``, ``replaced`` or ``unchanged``.

    Attributes are not compared, because equal attributes can be serialized differently. ``mark_newer`` adds
    ``is_newer``: whether the event arrived after the stored row, or null if there is none.
    """
    existing = stored.select(
        "event_id",
        F.struct(*_COMPARED_COLUMNS, _arrival_struct(stored).alias("arrival")).alias(
            "old"
        ),
    )
    old = F.col("old")
    column_diffs = (
        F.when(~F.col(name).eqNullSafe(old[name]), name) for name in _COMPARED_COLUMNS
    )
    changed_columns = F.when(
        old["arrival"] <= _arrival_struct(incoming), F.concat_ws(",", *column_diffs)
    ).otherwise("")
    action = (
        F.when(old.isNull(), "inserted")
        .when(changed_columns == "", "unchanged")
        .otherwise("replaced")
    )
    changes = incoming.join(existing, "event_id", "left").select(
        "event_id",
        action.alias("action"),
        changed_columns.alias("changed_columns"),
        "entity_id",
        "event_ts",
        old["entity_id"].alias("old_entity_id"),
        old["event_ts"].alias("old_event_ts"),
        (old["arrival"] < _arrival_struct(incoming)).alias("is_newer"),
    )
    return changes if mark_newer else changes.drop("is_newer")
