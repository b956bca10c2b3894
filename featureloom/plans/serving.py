"""Online store serialization and feature lookups with fallback to the offline history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions.evaluation import build_struct, evaluate_once
from featureloom.functions.json_values import (
    as_number,
    as_string,
    as_whole_number,
    deserialize_json,
    is_missing_or_null,
    build_object_schema,
    serialize_json,
    with_json_object,
)
from featureloom.functions.times import hour_start, parse_iso
from featureloom.operators.rows import create_literal_df
from featureloom.operators.skew import salted_lookup_join
from featureloom.plans.history import get_latest_snapshots
from featureloom.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_FIELDS
from featureloom.settings import DEFAULT_SETTINGS, Settings


def store_key(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Build the online store key from the key prefix and ``entity_id``."""
    return F.concat(F.lit(settings.key_prefix), "entity_id").alias("store_key")


def to_online_entries(
    snapshots: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert snapshots to key-value entries, serializing all fields as one JSON object."""
    value = serialize_json(F.struct(*SNAPSHOT_SCHEMA.names)).alias("store_value")
    return snapshots.select(store_key(settings), value)


def parse_trusted_snapshot() -> Column:
    """Parse ``store_value`` without validation. Only for values written by :func:`to_online_entries`."""
    return deserialize_json(F.col("store_value"), SNAPSHOT_SCHEMA)


def filter_entries_by_prefix(
    online_entries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``entity_id`` and ``store_value`` for entries with the configured key prefix."""
    entity_id = F.substr("store_key", F.lit(len(settings.key_prefix) + 1)).alias(
        "entity_id"
    )
    has_prefix = F.col("store_key").startswith(settings.key_prefix)
    return online_entries.filter(has_prefix).select(entity_id, "store_value")


def _typed_fields(value: Column) -> Column:
    """Convert parsed JSON to a struct of snapshot fields, with null for any type mismatch."""
    version = value["feature_version"]
    share = value["dominant_category_share"]
    fields = {
        "entity_id": as_string(value["entity_id"]),
        "as_of_ts": parse_iso(as_string(value["as_of_ts"])),
        "feature_version": F.nvl2(
            version, as_string(version), F.lit(schemas.FEATURE_VERSION)
        ),
        "clicks_1h": as_whole_number(value["clicks_1h"]),
        "sessions_24h": as_whole_number(value["sessions_24h"]),
        "purchase_value_24h": as_number(value["purchase_value_24h"]),
        "last_active_ts": parse_iso(as_string(value["last_active_ts"])),
        "click_to_impression_ratio_24h": as_number(
            value["click_to_impression_ratio_24h"]
        ),
        "dominant_category": as_string(value["dominant_category"]),
        "dominant_category_share": F.nvl2(share, as_number(share), F.lit(0.0)),
    }
    return build_struct(fields)


def with_online_snapshot(df: DataFrame) -> DataFrame:
    """Add ``online``, the snapshot decoded from ``store_value``, or null if validation fails.

    The store is shared with other writers, so every value is validated. A missing required field
    or a type mismatch makes the whole value corrupt. Unknown fields are ignored.
    """
    value, fields = F.col("_value"), F.col("_fields")
    not_null_checks = (
        f"_fields.{name} IS NOT NULL"
        for name in SNAPSHOT_SCHEMA.names
        if name != "dominant_category"
    )
    is_category_valid = fields["dominant_category"].isNotNull() | is_missing_or_null(
        value["dominant_category"]
    )
    snapshot = F.when(
        F.expr(" AND ".join(not_null_checks)) & is_category_valid,
        fields.dropFields("entity_id"),
    )
    return (
        with_json_object(
            df,
            F.col("store_value"),
            "_value",
            build_object_schema(*SNAPSHOT_SCHEMA.names),
        )
        .withColumn("_fields", _typed_fields(value))
        .select(*df.columns, evaluate_once(snapshot).alias("online"))
    )


def get_latest_offline(history: DataFrame) -> DataFrame:
    """Return each ``entity_id`` with its latest snapshot as an ``offline`` struct."""
    return get_latest_snapshots(history).select(
        "entity_id", F.struct(*SNAPSHOT_FIELDS).alias("offline")
    )


def decode_online_snapshots(
    online_entries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode entries with the configured key prefix into ``entity_id`` and ``online``.

    ``has_entry`` distinguishes corrupt entries from missing ones after a join.
    """
    decoded = with_online_snapshot(filter_entries_by_prefix(online_entries, settings))
    return decoded.selectExpr("entity_id", "true AS has_entry", "online")


def fetch_online(
    entities: DataFrame,
    online_entries: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``store_value`` and ``online`` to distinct ``entities``, decoding only the matching entries."""
    return with_online_snapshot(
        entities.join(
            filter_entries_by_prefix(online_entries, settings), "entity_id", "left"
        )
    )


def get_requested_entities(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null entity IDs in ``requests``."""
    return requests.select("entity_id").dropna().distinct()


def read_online(
    requests: DataFrame,
    online_entries: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each requested entity's online snapshot with a ``status`` of ok, missing or corrupt."""
    status = F.when(F.isnull("store_value"), "missing").when(
        F.isnull("online"), "corrupt"
    )
    fetched = fetch_online(get_requested_entities(requests), online_entries, settings)
    return fetched.select(
        "entity_id", status.otherwise("ok").alias("status"), "online.*"
    )


def serving_source() -> Column:
    """Return the lookup source: ``online`` if available, then ``offline``, otherwise ``missing``."""
    source = F.when(F.isnotnull("online"), "online").when(
        F.isnotnull("offline"), "offline"
    )
    return source.otherwise("missing").alias("source")


def resolve_served_features(
    history: DataFrame, online_entries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the features to serve for each known entity, along with their ``source``.

    A valid online value takes precedence even when stale. Fallback applies to the whole snapshot,
    so a null online category is never filled in from the history.
    """
    joined = decode_online_snapshots(online_entries, settings).join(
        get_latest_offline(history), "entity_id", "full"
    )
    resolved = joined.withColumn("chosen", F.coalesce("online", "offline"))
    return resolved.select("entity_id", serving_source(), "chosen.*")


def answer(requests: DataFrame, served_features: DataFrame) -> DataFrame:
    """Join requests to the output of :func:`resolve_served_features`, marking unknown entities ``missing``."""
    responses = salted_lookup_join(requests, served_features, ["entity_id"]).fillna(
        {"source": "missing"}
    )
    return responses.select(*requests.columns, "source", *SNAPSHOT_FIELDS)


def answer_one(
    entity_id: str,
    history: DataFrame,
    online_entries: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Look up features for a single entity, pushing the filter down to both store scans."""
    entity_history = history.filter(F.col("entity_id") == entity_id)
    entity_entry = online_entries.filter(
        F.col("store_key") == settings.key_prefix + entity_id
    )
    request = create_literal_df(
        history.sparkSession,
        [[entity_id]],
        schemas.build_schema(entity_id=schemas.TEXT),
    )
    return answer(
        request, resolve_served_features(entity_history, entity_entry, settings)
    )


def summarize_hourly_sources(responses: DataFrame) -> DataFrame:
    """Return request counts, entity counts and the oldest snapshot served per hour and source."""
    timestamped = responses.filter("request_ts IS NOT NULL")
    return timestamped.groupBy(
        hour_start(F.col("request_ts")).alias("hour_start"), "source"
    ).agg(
        F.count("*").alias("requests"),
        F.count_distinct("entity_id").alias("entities"),
        F.min("as_of_ts").alias("oldest_as_of_ts"),
    )
