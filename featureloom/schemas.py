"""Shared table schemas and constants. All timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()

# The event types that producers may send.
PAGE_VIEW = "page_view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, CLICK, ADD_TO_CART, PURCHASE)

# Default versions for events and online values that do not specify one.
DEFAULT_SCHEMA_VERSION = "1.0.0"
FEATURE_VERSION = "v1"


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``, all nullable."""
    base_fields = {
        field.name: field.dataType
        for base_schema in base_schemas
        for field in base_schema
    }
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_fields | fields).items()
        ]
    )


EVENT_HEADER_SCHEMA = build_schema(
    event_id=TEXT, entity_id=TEXT, event_type=TEXT, event_ts=TIME, schema_version=TEXT
)
EVENT_DETAILS_SCHEMA = build_schema(
    session_id=TEXT, page=TEXT, product_id=TEXT, category=TEXT, price=NUMBER
)

EVENT_SCHEMA = build_schema(
    EVENT_HEADER_SCHEMA, EVENT_DETAILS_SCHEMA, attributes_json=TEXT
)
INGESTED_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, ingested_at=TIME)
APP_EVENT_SCHEMA = build_schema(
    build_schema(emit_seq=COUNT),
    EVENT_HEADER_SCHEMA,
    metadata=build_schema(EVENT_DETAILS_SCHEMA, attributes=TEXT),
)

RECORD_KEY = ("partition_id", "message_offset")
MESSAGE_SCHEMA = build_schema(
    partition_id=COUNT,
    message_offset=COUNT,
    broker_ts=TIME,
    message_key=TEXT,
    message_value=TEXT,
)

# Sort keys for duplicate deliveries of an event, in priority order. ``emit_seq`` is null unless the
# publisher sent it; it breaks ties between events published together to different partitions.
ARRIVAL_SCHEMA = build_schema(
    broker_ts=TIME, emit_seq=COUNT, partition_id=COUNT, message_offset=COUNT
)

SNAPSHOT_KEY = ("entity_id", "as_of_ts", "feature_version")
# Sort keys for deduplicating snapshots and for selecting each entity's latest snapshot.
SNAPSHOT_DEDUP_ORDER = ("last_active_ts", "write_seq")
SNAPSHOT_RECENCY_ORDER = ("as_of_ts", "write_seq")
SNAPSHOT_SCHEMA = build_schema(
    entity_id=TEXT,
    as_of_ts=TIME,
    feature_version=TEXT,
    clicks_1h=COUNT,
    sessions_24h=COUNT,
    purchase_value_24h=NUMBER,
    last_active_ts=TIME,
    click_to_impression_ratio_24h=NUMBER,
    dominant_category=TEXT,
    dominant_category_share=NUMBER,
)
STORED_SNAPSHOT_SCHEMA = build_schema(build_schema(write_seq=COUNT), SNAPSHOT_SCHEMA)
SNAPSHOT_FIELDS = tuple(name for name in SNAPSHOT_SCHEMA.names if name != "entity_id")
FEATURE_COLUMNS = tuple(
    name
    for name in SNAPSHOT_SCHEMA.names
    if name not in (*SNAPSHOT_KEY, "last_active_ts")
)
NUMERIC_FEATURE_COLUMNS = tuple(
    name for name in FEATURE_COLUMNS if name != "dominant_category"
)

ONLINE_ENTRY_SCHEMA = build_schema(store_key=TEXT, store_value=TEXT)
LOOKUP_REQUEST_SCHEMA = build_schema(request_id=COUNT, entity_id=TEXT, request_ts=TIME)

TRAINING_ROW_SCHEMA = build_schema(
    StructType([field for field in SNAPSHOT_SCHEMA if field.name != "last_active_ts"]),
    purchased_24h=COUNT,
    purchase_value_24h_label=NUMBER,
)
