"""JSON serialization, flattening and deduplication of typed application events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from featureloom import schemas
from featureloom.functions.json_values import (
    empty_object,
    extract_member_json,
    escape_lossy_numbers,
    serialize_json,
    with_json_object,
)
from featureloom.functions.numbers import finite_or_null
from featureloom.operators.rows import get_latest_per_key

# Nested schema of an event's JSON document, with its attributes embedded as an object.
DOCUMENT_SCHEMA = schemas.build_schema(
    schemas.EVENT_HEADER_SCHEMA,
    metadata=schemas.build_schema(
        schemas.EVENT_DETAILS_SCHEMA, attributes=VariantType()
    ),
)

_DETAIL_COLUMNS = [f"metadata.{name}" for name in schemas.EVENT_DETAILS_SCHEMA.names]


def _with_metadata(events: DataFrame, **overrides: Column) -> DataFrame:
    existing_fields = {
        name: F.col(f"metadata.{name}")
        for name in DOCUMENT_SCHEMA["metadata"].dataType.names
    }
    struct_fields = (
        value.alias(name) for name, value in (existing_fields | overrides).items()
    )
    return events.withColumn("metadata", F.struct(*struct_fields))


def _embed_attributes(app_events: DataFrame) -> DataFrame:
    parsed = with_json_object(
        app_events, escape_lossy_numbers(F.col("metadata.attributes")), "_attributes"
    )
    attributes = F.coalesce("_attributes", empty_object())
    return _with_metadata(parsed, attributes=attributes).drop("_attributes")


def to_documents(app_events: DataFrame) -> DataFrame:
    """Convert events to :data:`DOCUMENT_SCHEMA` rows, keeping ``emit_seq``.

    Attributes that are not a JSON object become ``{}``. Non-finite prices, which JSON cannot represent, become null.
    """
    return _with_metadata(
        _embed_attributes(app_events), price=finite_or_null(F.col("metadata.price"))
    )


def to_messages(documents: DataFrame) -> DataFrame:
    """Serialize the output of :func:`to_documents` as topic messages keyed by entity, keeping ``emit_seq``."""
    return documents.select(
        "emit_seq",
        F.col("entity_id").alias("message_key"),
        serialize_json(F.struct(*DOCUMENT_SCHEMA.names)).alias("message_value"),
    )


def _flatten_metadata(documents: DataFrame, attributes_json: Column) -> DataFrame:
    return documents.select(
        "*", *_DETAIL_COLUMNS, attributes_json.alias("attributes_json")
    ).drop("metadata")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten :data:`DOCUMENT_SCHEMA` rows parsed from the JSON in ``line``, with attributes as key-sorted JSON."""
    attributes_json = extract_member_json(
        F.col("line"), "$.metadata.attributes", F.col("metadata.attributes")
    )
    return _flatten_metadata(documents, attributes_json).drop("line")


def flatten(app_events: DataFrame) -> DataFrame:
    """Flatten events to the event store schema, keeping ``emit_seq``. No rows are rejected."""
    return _flatten_metadata(
        _embed_attributes(app_events), serialize_json(F.col("metadata.attributes"))
    )


def flatten_without_attributes(app_events: DataFrame) -> DataFrame:
    """Flatten events like :func:`flatten`, but drop the attributes to avoid parsing JSON."""
    return app_events.select("*", *_DETAIL_COLUMNS).drop("metadata")


def deduplicate_by_emit_order(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the most recently emitted retry or correction."""
    return get_latest_per_key(events, ["event_id"], ["emit_seq"])


def find_duplicate_ids(app_events: DataFrame) -> DataFrame:
    """Return duplicated event ids. A ``variants`` count of 1 indicates retries; more indicates a conflict."""
    content_cols = [
        *schemas.EVENT_HEADER_SCHEMA.names,
        *schemas.EVENT_DETAILS_SCHEMA.names,
    ]
    variants = (
        flatten_without_attributes(app_events)
        .groupBy(*content_cols)
        .agg(
            F.count("*").alias("copies"),
            F.min("emit_seq").alias("first"),
            F.max("emit_seq").alias("last"),
        )
    )
    counts_by_id = variants.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        (F.sum("copies") - 1).alias("surplus"),
        F.count("*").alias("variants"),
        F.min("first").alias("first_emit_seq"),
        F.max("last").alias("last_emit_seq"),
    )
    return counts_by_id.filter("copies > 1")
